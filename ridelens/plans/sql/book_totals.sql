WITH unmarked AS (
  SELECT book_id,
         CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS t
  FROM book_texts
), marks AS (
  SELECT book_id, t,
         regexp_matches(t, '(?s)\*{3} ?START OF.*?\*{3}') AS has_start,
         regexp_matches(t, '\*{3} ?END OF') AS has_end,
         length(regexp_extract(t, '(?s)^(.*?\*{3} ?START OF.*?\*{3})', 1)) AS start_end,
         length(regexp_extract(t, '(?s)^(.*?)\*{3} ?END OF', 1)) + 1 AS end_begin
  FROM unmarked
), stripped AS (
  SELECT book_id,
         CASE WHEN has_start AND has_end
              THEN substr(t, start_end + 1, greatest(end_begin - start_end - 1, 0))
              ELSE t END AS text
  FROM marks
), parts AS (
  SELECT book_id, regexp_split_to_array(text, '\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]') AS p,
         regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z'']+') AS w
  FROM stripped
)
SELECT book_id,
       CAST(CASE WHEN p[len(p)] = '' THEN len(p) - 1 ELSE len(p) END AS BIGINT) AS lines,
       CAST(len(w) AS BIGINT) AS total_words,
       CAST(len(list_distinct(w)) AS BIGINT) AS distinct_words
FROM parts
