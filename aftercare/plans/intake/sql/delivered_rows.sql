-- Data rows with their fields. Commas inside quotes survive because the text is cut at the quotes first.
SELECT *,
       string_split(
           array_to_string(
               list_transform(string_split(line_text, '"'), lambda part, place: if(place & 1 = 1, replace(part, ',', chr(31)), part)),
               ''),
           chr(31)) AS fields
FROM delivery_lines WHERE line_no <> 1 AND line_text <> ''
