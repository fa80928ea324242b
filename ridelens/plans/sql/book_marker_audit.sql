WITH unmarked AS (
  SELECT book_id, starts_with(text, chr(65279)) AS has_bom,
         CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS t
  FROM book_texts
), marks AS (
  SELECT book_id, has_bom, t,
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
)
SELECT m.book_id, m.has_bom, m.has_start, m.has_end, m.has_start AND m.has_end AS stripped,
       CAST(length(m.t) AS BIGINT) AS raw_chars, CAST(length(s.text) AS BIGINT) AS kept_chars
FROM marks m JOIN stripped s ON m.book_id = s.book_id
