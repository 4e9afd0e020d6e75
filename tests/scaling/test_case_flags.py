"""Scaling test for streaming case flag updates when few incoming claim lines are inpatient."""

from aftercare import TableFolder
from aftercare.streaming.measure import CurrentCaseFlags
from tests.effort import measured
from tests.scaling.tables import generate_claim_lines


def test_micro_batch_is_read_once(spark, empty_data, tmp_path):
    claims = generate_claim_lines(
        spark, tmp_path, 20_000, service_line="IF(line_id < 10, 'I31', 'P32')"
    )
    job = CurrentCaseFlags(spark, f"{tmp_path}/job", TableFolder(spark, empty_data))
    with measured(spark) as metrics:
        job.start(
            spark.readStream.schema(claims.schema).parquet(f"{tmp_path}/lines")
        ).awaitTermination()
    assert 20_000 <= metrics.read_rows < 25_000
    assert job.admissions.read().count() == 1
