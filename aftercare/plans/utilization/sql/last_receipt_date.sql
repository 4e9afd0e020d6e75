SELECT make_timestamp(epoch_us(max(received_at)))::DATE FROM claims
