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
), pairs AS (
  SELECT word, next_word, count(*) AS k FROM (
    SELECT word, lead(word) OVER (PARTITION BY book_id ORDER BY position) AS next_word FROM tokens)
  WHERE next_word IS NOT NULL GROUP BY ALL
), counts AS (
  SELECT *, CAST(sum(k) OVER (PARTITION BY word) AS DOUBLE) AS r, CAST(sum(k) OVER (PARTITION BY next_word) AS DOUBLE) AS c,
         CAST(sum(k) OVER () AS DOUBLE) AS n FROM pairs
)
SELECT word, next_word, k AS count, round(2 * (k * ln(k * n / (r * c))
    + CASE WHEN r > k THEN (r - k) * ln((r - k) * n / (r * (n - c))) ELSE 0 END
    + CASE WHEN c > k THEN (c - k) * ln((c - k) * n / ((n - r) * c)) ELSE 0 END
    + CASE WHEN n - r - c + k > 0 THEN (n - r - c + k) * ln((n - r - c + k) * n / ((n - r) * (n - c))) ELSE 0 END), 2) AS score
FROM counts
WHERE k >= 2 AND k * n > r * c AND length(word) > 1 AND length(next_word) > 1
  AND word NOT IN ('a','about','all','am','an','and','are','as','at','be','been','but','by','can','could','d','did','do','does','don','down','for','from','had','has','have','he','her','him','his','i','if','in','into','is','it','its','just','ll','m','may','me','might','my','no','not','of','on','one','or','our','out','over','re','s','said','shall','she','should','so','t','than','that','the','their','them','then','there','these','they','this','those','to','too','up','us','ve','very','was','we','were','what','which','who','whom','will','with','would','you','your')
  AND next_word NOT IN ('a','about','all','am','an','and','are','as','at','be','been','but','by','can','could','d','did','do','does','don','down','for','from','had','has','have','he','her','him','his','i','if','in','into','is','it','its','just','ll','m','may','me','might','my','no','not','of','on','one','or','our','out','over','re','s','said','shall','she','should','so','t','than','that','the','their','them','then','there','these','they','this','those','to','too','up','us','ve','very','was','we','were','what','which','who','whom','will','with','would','you','your')
