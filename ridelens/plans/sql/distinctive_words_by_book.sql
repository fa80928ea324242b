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
), toks AS (
  SELECT book_id,
         regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z'']+') AS words
  FROM stripped
), tokens AS (
  SELECT book_id, unnest(words) AS word, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS position
  FROM toks
), counts AS (
  SELECT book_id, word, count(*) AS "count" FROM tokens
  WHERE length(word) > 1 AND word NOT IN ('a','about','all','am','an','and','are','as','at','be','been','but','by','can','could','d','did','do','does','don','down','for','from','had','has','have','he','her','him','his','i','if','in','into','is','it','its','just','ll','m','may','me','might','my','no','not','of','on','one','or','our','out','over','re','s','said','shall','she','should','so','t','than','that','the','their','them','then','there','these','they','this','those','to','too','up','us','ve','very','was','we','were','what','which','who','whom','will','with','would','you','your') GROUP BY 1, 2
), scored AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS books FROM counts
)
SELECT book_id, CAST(rank AS INTEGER) AS rank, word, "count", books, "count" / books AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY "count" / books DESC, word) AS rank FROM scored
) WHERE rank <= 10
