"""Independent SQL statements of what the jobs compute, for DuckDB over the raw tables.

The tables are visible as views named after them (``rating_lines``, ``movie_lines``,
``text_lines``, ``documents``). Each constant is one SELECT whose rows must equal
the job of the same name, ignoring row order. The tests run them against the Spark
jobs on small generated and delivered tables.

DuckDB's regular expressions have no look-ahead, so quoted CSV fields are matched
without checking that a closing quote ends the field; lines where that matters (text
right after a closing quote) do not occur in well-formed CSV.
"""

from __future__ import annotations


def _decode(x: str) -> str:
    return (f"nullif(CASE WHEN regexp_matches({x}, '^\".*\"$') "
            f"THEN replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END, '')")


def _fields(table: str) -> str:
    return (
        "SELECT path, line_no, line, CASE WHEN position('\"' IN l) > 0 THEN "
        "regexp_extract_all(l, '(?:^|,)(\"(?:[^\"]|\"\")*\"|[^,]*)', 1) "
        f"ELSE string_split(l, ',') END AS f FROM (SELECT *, CASE WHEN starts_with(line, "
        f"chr(65279)) THEN substr(line, 2) ELSE line END AS l FROM {table})")


_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# All rating lines with kind and parsed values.
RATING_ROWS = f"""
rating_fields AS ({_fields('rating_lines')}),
rating_parsed AS (
  SELECT path, line_no, line, {_decode('f[1]')} AS user_id, {_decode('f[2]')} AS movie_id,
         {_decode('f[3]')} AS rating_text, {_decode('f[4]')} AS ts_text
  FROM rating_fields),
rating_typed AS (
  SELECT *,
    CASE WHEN movie_id = 'movieId' THEN 'header' WHEN movie_id IS NULL THEN 'rejected'
         ELSE 'valid' END AS kind,
    CASE WHEN regexp_matches(trim(rating_text, ' '), '{_DECIMAL}')
          AND abs(try_cast(trim(rating_text, ' ') AS DOUBLE)) < 'inf'::DOUBLE
         THEN try_cast(trim(rating_text, ' ') AS DOUBLE) END AS rating,
    CASE WHEN regexp_matches(ts_text, '^[0-9]+$')
          AND try_cast(ts_text AS BIGINT) <= 9223372036854
         THEN make_timestamp(try_cast(ts_text AS BIGINT) * 1000000) END AS ts
  FROM rating_parsed),
ratings AS (
  SELECT path, line_no, user_id, movie_id, rating, ts FROM rating_typed WHERE kind = 'valid')
"""

MOVIE_ROWS = f"""
movie_fields AS ({_fields('movie_lines')}),
movie_parsed AS (
  SELECT path, line_no, line, {_decode('f[1]')} AS movie_id, {_decode('f[2]')} AS title,
         {_decode('f[3]')} AS genres
  FROM movie_fields),
movie_typed AS (
  SELECT *, CASE WHEN movie_id = 'movieId' THEN 'header'
                 WHEN movie_id IS NULL OR title IS NULL THEN 'rejected' ELSE 'valid' END AS kind
  FROM movie_parsed),
accepted AS (SELECT path, line_no, movie_id, title, genres FROM movie_typed WHERE kind = 'valid'),
best_title AS (SELECT movie_id, max(title) AS title FROM accepted GROUP BY movie_id),
catalog AS (
  SELECT b.movie_id, b.title, max(a.genres) AS genres
  FROM best_title b JOIN accepted a ON a.movie_id = b.movie_id AND a.title = b.title
  GROUP BY b.movie_id, b.title)
"""

TOKENS_TEXT = """
text_tokens AS (
  SELECT path, line_no, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word
  FROM text_lines)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts)


BOTH = _with(RATING_ROWS, MOVIE_ROWS)
RATINGS_ONLY = _with(RATING_ROWS)
MOVIES_ONLY = _with(MOVIE_ROWS)

POPULARITY_RANKING = BOTH + """
SELECT r.movie_id, c.title, count(*)::BIGINT AS review_count
FROM ratings r LEFT JOIN catalog c USING (movie_id) GROUP BY r.movie_id, c.title"""

TOP_RATED = BOTH + """
SELECT s.movie_id, c.title, s.avg_rating, s.review_count FROM (
  SELECT movie_id, avg(rating) AS avg_rating, count(rating)::BIGINT AS review_count
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id) s
LEFT JOIN catalog c USING (movie_id) WHERE s.review_count > 10 AND s.avg_rating > 4.0"""

REVIEW_COUNTS = """
SELECT f[2] AS movie_id, count(*)::BIGINT AS review_count FROM (
  SELECT string_split(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2)
                      ELSE line END, ',') AS f FROM rating_lines)
WHERE f[2] IS NOT NULL AND f[2] <> '' AND f[2] <> 'movieId' GROUP BY 1"""

WORD_COUNT = _with(TOKENS_TEXT) + """
SELECT word, count(*)::BIGINT AS word_count FROM text_tokens GROUP BY word"""

INGEST_RATINGS = RATINGS_ONLY + "\nSELECT * FROM ratings"

INGEST_MOVIES = MOVIES_ONLY + "\nSELECT * FROM catalog"

JOIN_TITLES = BOTH + """
SELECT r.movie_id, c.title, c.genres, count(*)::BIGINT AS review_count
FROM ratings r JOIN catalog c USING (movie_id) GROUP BY r.movie_id, c.title, c.genres"""

TAGGED_UNION_COUNTS = BOTH + """
SELECT movie_id, count_if(src = 'm')::BIGINT AS movie_lines_n,
       count_if(src = 'r')::BIGINT AS rating_lines_n
FROM (SELECT movie_id, 'm' AS src FROM accepted UNION ALL SELECT movie_id, 'r' FROM ratings)
GROUP BY movie_id"""

RATING_STATS_PER_MOVIE = BOTH + """
SELECT s.movie_id, c.title, s.n_ratings, s.mean_rating, s.min_rating, s.max_rating,
       s.stddev_rating FROM (
  SELECT movie_id, count(*)::BIGINT AS n_ratings, avg(rating) AS mean_rating,
         min(rating) AS min_rating, max(rating) AS max_rating, stddev_samp(rating) AS stddev_rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id) s LEFT JOIN catalog c USING (movie_id)"""

RATING_HISTOGRAM_PER_MOVIE = RATINGS_ONLY + """
SELECT movie_id, rating, count(*)::BIGINT AS n FROM ratings WHERE rating IS NOT NULL
GROUP BY movie_id, rating"""

EXACT_MEDIAN_RATING = RATINGS_ONLY + """
SELECT movie_id, count(*)::BIGINT AS n_ratings, median(rating) AS median_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"""

_COUNTS = """
counts AS (SELECT movie_id, count(*)::BIGINT AS review_count FROM ratings GROUP BY movie_id)"""

TOP_K_MOST_RATED = BOTH + "," + _COUNTS + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY review_count DESC, movie_id)::INT AS rank, k.movie_id,
         c.title, k.review_count
  FROM counts k LEFT JOIN catalog c USING (movie_id)) WHERE rank <= 100"""

RANK_BY_COUNT_DENSE = RATINGS_ONLY + "," + _COUNTS + """
SELECT movie_id, review_count, dense_rank() OVER (ORDER BY review_count DESC)::BIGINT AS count_rank
FROM counts"""

DAMPED_MEAN_RANKING = BOTH + """,
rated AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
g AS (SELECT avg(rating) AS g FROM rated),
per AS (SELECT movie_id, count(*)::BIGINT AS n_ratings,
               (sum(rating) + 10 * (SELECT g FROM g)) / (count(*) + 10) AS damped_mean
        FROM rated GROUP BY movie_id)
SELECT p.movie_id, c.title, p.n_ratings, p.damped_mean,
       row_number() OVER (ORDER BY p.damped_mean DESC, p.movie_id)::BIGINT AS rank
FROM per p LEFT JOIN catalog c USING (movie_id)"""

LONG_TAIL_SHARE = RATINGS_ONLY + "," + _COUNTS + """,
ranked AS (SELECT *, row_number() OVER (ORDER BY review_count DESC, movie_id) AS rk FROM counts),
m AS (SELECT count(*) AS m, sum(review_count) AS n FROM counts)
SELECT m.m::BIGINT AS n_movies, ceil(m.m / 100.0)::BIGINT AS n_top, m.n::BIGINT AS n_rows,
  (SELECT sum(review_count) FROM ranked WHERE rk <= ceil(m.m / 100.0)) / m.n AS top_share,
  (SELECT movie_id FROM ranked WHERE rk = 1) AS top_movie,
  (SELECT review_count FROM ranked WHERE rk = 1) / m.n AS top_movie_share
FROM m"""

UNRATED_MOVIES = BOTH + """
SELECT * FROM catalog WHERE movie_id NOT IN (SELECT movie_id FROM ratings)"""

ORPHAN_RATINGS = BOTH + """
SELECT movie_id, count(*)::BIGINT AS n_rows, count(DISTINCT user_id)::BIGINT AS n_users,
       min(path) AS first_path
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM catalog) GROUP BY movie_id"""

CONTROVERSIAL_MOVIES = BOTH + """,
s AS (SELECT movie_id, count(*)::BIGINT AS n_ratings, avg(rating) AS mean_rating,
             sqrt(greatest(count(*) * sum(rating * rating) - sum(rating) * sum(rating), 0)
                  / (count(*) * count(*))) AS spread
      FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) > 10)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY spread DESC, movie_id)::INT AS rank, s.movie_id, c.title,
         s.n_ratings, s.mean_rating, s.spread
  FROM s LEFT JOIN catalog c USING (movie_id)) WHERE rank <= 50"""

FIRST_LAST_RATING = RATINGS_ONLY + """
SELECT movie_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS n_rows,
       min(user_id) FILTER (WHERE ts = mts) AS first_user
FROM (SELECT *, min(ts) OVER (PARTITION BY movie_id) AS mts FROM ratings WHERE ts IS NOT NULL)
GROUP BY movie_id"""

_GENRES = """
movie_genre AS (
  SELECT DISTINCT movie_id, g AS genre FROM (
    SELECT movie_id, unnest(string_split(coalesce(genres, ''), '|')) AS g FROM catalog)
  WHERE g <> '' AND g <> '(no genres listed)'),
mstats AS (SELECT movie_id, count(*) AS n, sum(rating) AS s, avg(rating) AS mean_rating
           FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)"""

GENRE_RATING_STATS = BOTH + "," + _GENRES + """
SELECT genre, sum(n)::BIGINT AS n_ratings, count(*)::BIGINT AS n_movies,
       sum(s) / sum(n) AS mean_rating
FROM movie_genre JOIN mstats USING (movie_id) GROUP BY genre"""

GENRE_PERCENTILE_RANK = BOTH + "," + _GENRES + """
SELECT genre, movie_id, mean_rating,
       coalesce(percent_rank() OVER (PARTITION BY genre ORDER BY mean_rating), 0) AS pct
FROM movie_genre JOIN mstats USING (movie_id)"""

TOP_MOVIES_PER_GENRE = BOTH + "," + _GENRES + """
SELECT * FROM (
  SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n DESC,
                                   movie_id)::INT AS rank,
         movie_id, c.title, mean_rating, n::BIGINT AS n_ratings
  FROM movie_genre JOIN mstats USING (movie_id) JOIN catalog c USING (movie_id)
  WHERE n > 10) WHERE rank <= 10"""

MOVIES_PER_GENRE = MOVIES_ONLY + """,
g AS (SELECT movie_id, list_distinct(list_filter(string_split(coalesce(genres, ''), '|'),
        lambda x: x <> '' AND x <> '(no genres listed)')) AS gs FROM catalog)
SELECT genre, count(*)::BIGINT AS n_movies FROM (
  SELECT movie_id, unnest(gs) AS genre FROM g WHERE len(gs) > 0
  UNION ALL SELECT movie_id, NULL FROM g WHERE len(gs) = 0) GROUP BY genre"""

GENRE_PAIR_COUNTS = _with(MOVIE_ROWS, """
movie_genre AS (
  SELECT DISTINCT movie_id, g AS genre FROM (
    SELECT movie_id, unnest(string_split(coalesce(genres, ''), '|')) AS g FROM catalog)
  WHERE g <> '' AND g <> '(no genres listed)')""") + """
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*)::BIGINT AS n_movies
FROM movie_genre a JOIN movie_genre b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2"""

_YEAR = ("CASE WHEN regexp_matches(rtrim(title, ' \t'), '\\(([0-9]{4})\\)$') THEN "
         "regexp_extract(rtrim(title, ' \t'), '\\(([0-9]{4})\\)$', 1)::INT END")

RELEASE_YEAR_STATS = BOTH + f""",
mstats AS (SELECT movie_id, count(*) AS n, sum(rating) AS s
           FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT {_YEAR} AS release_year, count(*)::BIGINT AS n_movies,
       coalesce(sum(n), 0)::BIGINT AS n_ratings, sum(s) / sum(n) AS mean_rating
FROM catalog LEFT JOIN mstats USING (movie_id) GROUP BY 1"""

TOP_RATED_PER_DECADE = BOTH + f""",
mstats AS (SELECT movie_id, count(*)::BIGINT AS n, avg(rating) AS m
           FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
d AS (SELECT (floor({_YEAR} / 10) * 10)::INT AS decade, movie_id, title, m, n
      FROM catalog JOIN mstats USING (movie_id) WHERE n > 10 AND m > 4.0)
SELECT * FROM (
  SELECT decade, row_number() OVER (PARTITION BY decade ORDER BY m DESC, n DESC, movie_id)::INT
         AS rank, movie_id, title, m AS avg_rating, n AS review_count
  FROM d WHERE decade IS NOT NULL) WHERE rank <= 5"""

USER_GENRE_PROFILE = BOTH + "," + _GENRES + """,
r AS (SELECT user_id, movie_id, rating FROM ratings
      WHERE rating IS NOT NULL AND user_id IS NOT NULL
        AND movie_id IN (SELECT movie_id FROM catalog)),
t AS (SELECT user_id, count(*) AS total FROM r GROUP BY user_id)
SELECT r.user_id, g.genre, count(*)::BIGINT AS n_ratings, avg(r.rating) AS mean_rating,
       count(*) / any_value(t.total) AS share
FROM r JOIN movie_genre g USING (movie_id) JOIN t USING (user_id) GROUP BY r.user_id, g.genre"""

USER_ACTIVITY = RATINGS_ONLY + """
SELECT user_id, count(*)::BIGINT AS n_rows, count(rating)::BIGINT AS n_rated,
       avg(rating) AS mean_rating, count(DISTINCT movie_id)::BIGINT AS n_movies,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id"""

DAILY_ACTIVE_RATERS = RATINGS_ONLY + """
SELECT ts::DATE AS day, count(DISTINCT user_id)::BIGINT AS n_users, count(*)::BIGINT AS n_rows,
       count(DISTINCT movie_id)::BIGINT AS n_movies
FROM ratings WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"""

MONTHLY_RATING_TREND = RATINGS_ONLY + """
SELECT date_trunc('month', ts)::DATE AS month, count(*)::BIGINT AS n_ratings,
       avg(rating) AS mean_rating, count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT movie_id)::BIGINT AS n_movies
FROM ratings WHERE ts IS NOT NULL AND rating IS NOT NULL GROUP BY 1"""

YEARLY_RATING_DISTRIBUTION = RATINGS_ONLY + """
SELECT year, rating, n, n / sum(n) OVER (PARTITION BY year) AS share FROM (
  SELECT year(ts)::INT AS year, rating, count(*)::BIGINT AS n FROM ratings
  WHERE ts IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2)"""

WEEKLY_TOP_MOVIES = BOTH + """
SELECT w.week_start, w.rank, w.movie_id, c.title, w.n_rows FROM (
  SELECT week_start, movie_id, n_rows,
         row_number() OVER (PARTITION BY week_start ORDER BY n_rows DESC, movie_id)::INT AS rank
  FROM (SELECT date_trunc('week', ts)::DATE AS week_start, movie_id, count(*)::BIGINT AS n_rows
        FROM ratings WHERE ts IS NOT NULL GROUP BY 1, 2)) w
LEFT JOIN catalog c USING (movie_id) WHERE w.rank <= 10"""

CUMULATIVE_RATINGS_PER_MOVIE = RATINGS_ONLY + """
SELECT movie_id, month, n_month,
       sum(n_month) OVER (PARTITION BY movie_id ORDER BY month)::BIGINT AS n_to_date
FROM (SELECT movie_id, date_trunc('month', ts)::DATE AS month, count(*)::BIGINT AS n_month
      FROM ratings WHERE ts IS NOT NULL GROUP BY 1, 2)"""

USER_COHORTS = RATINGS_ONLY + """,
um AS (SELECT DISTINCT user_id, date_trunc('month', ts)::DATE AS month FROM ratings
       WHERE ts IS NOT NULL AND user_id IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM um GROUP BY user_id)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_since,
       count(*)::BIGINT AS n_users
FROM um JOIN c USING (user_id) GROUP BY 1, 2"""

USER_SESSIONS = RATINGS_ONLY + """,
r AS (SELECT user_id, movie_id, ts FROM ratings WHERE ts IS NOT NULL AND user_id IS NOT NULL),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM (SELECT *, CASE WHEN epoch(ts) - epoch(lag(ts) OVER (PARTITION BY user_id ORDER BY ts))
                                > 1800 THEN 1 ELSE 0 END AS brk FROM r))
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS n_rows,
       count(DISTINCT movie_id)::BIGINT AS n_movies
FROM s GROUP BY user_id, sid"""

REPEAT_RATERS = RATINGS_ONLY + """
SELECT user_id, movie_id, count(*)::BIGINT AS n_rows, count(DISTINCT rating)::BIGINT AS n_values,
       min(rating) AS min_rating, max(rating) AS max_rating, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM ratings WHERE rating IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""

_LATEST = """
up AS (SELECT user_id, movie_id, rating, ts, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY ts DESC, path DESC, line_no DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id)::BIGINT AS n_versions
  FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL)
  WHERE rn = 1)"""

LATEST_RATING_UPSERT = RATINGS_ONLY + "," + _LATEST + "\nSELECT * FROM up"

MEAN_CENTERED_RATINGS = RATINGS_ONLY + "," + _LATEST + """
SELECT user_id, movie_id, rating, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
       rating - avg(rating) OVER (PARTITION BY user_id) AS centered FROM up"""

USER_RATING_BIAS = RATINGS_ONLY + "," + _LATEST + """
SELECT user_id, count(*)::BIGINT AS n, avg(rating) AS mean_rating,
       avg(rating - mm) AS mean_offset
FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS mm FROM up) GROUP BY user_id"""

_SPLIT = """
split AS (
  SELECT user_id, movie_id, rating, ts,
         CASE WHEN count(*) OVER (PARTITION BY user_id) >= 2 AND
                   row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id DESC) = 1
              THEN 'test' ELSE 'train' END AS split
  FROM up)"""

LEAVE_LAST_OUT_SPLIT = RATINGS_ONLY + "," + _LATEST + "," + _SPLIT + """
SELECT * FROM split"""

# The hit test walks the popularity order for each test user, skipping the user's
# train movies: explicit list positions rather than rank arithmetic.
POPULARITY_BASELINE_HITS = RATINGS_ONLY + "," + _LATEST + "," + _SPLIT + """,
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test'),
pop AS (SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS r
        FROM train GROUP BY movie_id),
cand AS (
  SELECT t.user_id, p.movie_id,
         row_number() OVER (PARTITION BY t.user_id ORDER BY p.r) AS pos
  FROM test t CROSS JOIN pop p
  WHERE NOT EXISTS (SELECT 1 FROM train x WHERE x.user_id = t.user_id AND x.movie_id = p.movie_id)),
hits AS (SELECT t.user_id, EXISTS (SELECT 1 FROM cand c WHERE c.user_id = t.user_id
                                   AND c.movie_id = t.movie_id AND c.pos <= 10) AS hit
         FROM test t)
SELECT count(*)::BIGINT AS n_users, count_if(hit)::BIGINT AS n_hits,
       count_if(hit) / count(*) AS hit_rate FROM hits"""

FREQUENT_MOVIE_PAIRS = RATINGS_ONLY + "," + _LATEST + """,
likes AS (SELECT user_id, movie_id FROM up WHERE rating >= 4.0)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*)::BIGINT AS n_users,
       count(*) / (SELECT count(DISTINCT user_id) FROM likes) AS support
FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING count(*) >= 20"""

MOVIE_SIMILARITY = RATINGS_ONLY + "," + _LATEST + """,
pairs AS (
  SELECT a.movie_id AS m1, b.movie_id AS m2, count(*) AS n,
         sum(a.rating * b.rating) / (sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating)))
           AS sim
  FROM up a JOIN up b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT movie_id, rank, other_movie_id, similarity, n_common FROM (
  SELECT m1 AS movie_id, row_number() OVER (PARTITION BY m1 ORDER BY sim DESC, n DESC, m2)::INT AS rank,
         m2 AS other_movie_id, sim AS similarity, n::BIGINT AS n_common FROM pairs)
WHERE rank <= 10"""

# The value at position ceil(p * n) (at least 1) of each movie's sorted ratings.
RATING_QUANTILES = RATINGS_ONLY + """,
r AS (SELECT movie_id, rating,
             row_number() OVER (PARTITION BY movie_id ORDER BY rating) AS pos,
             count(*) OVER (PARTITION BY movie_id) AS n
      FROM ratings WHERE rating IS NOT NULL)
SELECT movie_id, any_value(n)::BIGINT AS n_ratings,
       max(rating) FILTER (WHERE pos = greatest(ceil(n * 0.25), 1)) AS q25,
       max(rating) FILTER (WHERE pos = greatest(ceil(n * 0.5), 1)) AS q50,
       max(rating) FILTER (WHERE pos = greatest(ceil(n * 0.75), 1)) AS q75
FROM r GROUP BY movie_id"""

DEDUPE_RATING_LINES = RATINGS_ONLY + """
SELECT user_id, movie_id, rating, ts, count(*)::BIGINT AS copies,
       arg_min(path, (path, line_no)) AS first_path,
       arg_min(line_no, (path, line_no)) AS first_line_no
FROM ratings GROUP BY user_id, movie_id, rating, ts"""

CATALOG_UPSERT = MOVIES_ONLY + """
SELECT movie_id, title, genres, path AS source_path, line_no AS source_line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY path DESC, line_no DESC) AS rn
  FROM accepted) WHERE rn = 1"""

CATALOG_HISTORY = MOVIES_ONLY + """,
o AS (SELECT *, lag(title) OVER w AS pt, lag(genres) OVER w AS pg,
             row_number() OVER w AS rn
      FROM accepted WINDOW w AS (PARTITION BY movie_id ORDER BY path, line_no)),
s AS (SELECT * FROM o WHERE rn = 1 OR title IS DISTINCT FROM pt OR genres IS DISTINCT FROM pg)
SELECT movie_id, row_number() OVER w2 ::INT AS version, title, genres, path AS from_path,
       line_no AS from_line_no, lead(path) OVER w2 AS to_path
FROM s WINDOW w2 AS (PARTITION BY movie_id ORDER BY path, line_no)"""

FILE_LOAD_AUDIT = RATINGS_ONLY + """
SELECT path, count(*)::BIGINT AS n_lines, count_if(kind = 'header')::BIGINT AS n_headers,
       count_if(kind = 'rejected')::BIGINT AS n_rejected, count_if(kind = 'valid')::BIGINT AS n_valid,
       count_if(kind = 'valid' AND rating IS NULL)::BIGINT AS n_null_rating,
       min(ts) FILTER (WHERE kind = 'valid') AS min_ts, max(ts) FILTER (WHERE kind = 'valid') AS max_ts
FROM rating_typed GROUP BY path"""

REJECTED_LINE_REPORT = BOTH + """
SELECT path, reason, count(*)::BIGINT AS line_count FROM (
  SELECT path, CASE WHEN kind = 'header' THEN NULL
                    WHEN movie_id IS NULL THEN 'missing_movie_id'
                    WHEN rating_text IS NULL THEN 'missing_rating'
                    WHEN rating IS NULL THEN 'bad_rating'
                    WHEN ts IS NULL THEN 'bad_timestamp' END AS reason FROM rating_typed
  UNION ALL
  SELECT path, CASE WHEN kind = 'header' THEN NULL
                    WHEN movie_id IS NULL THEN 'missing_movie_id'
                    WHEN title IS NULL THEN 'missing_title' END FROM movie_typed)
WHERE reason IS NOT NULL GROUP BY 1, 2"""

LATE_RATINGS_REPORT = RATINGS_ONLY + """,
t AS (SELECT * FROM ratings WHERE ts IS NOT NULL),
f AS (SELECT path, max(max(ts)) OVER (ORDER BY path ROWS BETWEEN UNBOUNDED PRECEDING
                                      AND 1 PRECEDING) AS w FROM t GROUP BY path)
SELECT t.path, t.line_no, t.user_id, t.movie_id, t.ts,
       (epoch(f.w) - epoch(t.ts))::BIGINT AS lateness_seconds
FROM t JOIN f USING (path) WHERE f.w IS NOT NULL AND epoch(f.w) - epoch(t.ts) > 86400"""

INCREMENTAL_RATINGS_LOAD = INGEST_RATINGS

CONFLICTING_MOVIE_IDS = MOVIES_ONLY + """
SELECT movie_id, count(*)::BIGINT AS n_lines, list_sort(list_distinct(list(title))) AS titles
FROM accepted GROUP BY movie_id HAVING count(DISTINCT title) >= 2"""

SHARED_TITLES = MOVIES_ONLY + """
SELECT title, count(*)::BIGINT AS n_movies, list_sort(list(movie_id)) AS movie_ids
FROM catalog GROUP BY title HAVING count(*) >= 2"""

WORD_COUNT_DOCUMENTS = """
SELECT word, count(*)::BIGINT AS word_count FROM (
  SELECT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS word FROM documents
  WHERE text IS NOT NULL) GROUP BY word"""

TITLE_WORD_COUNT = MOVIES_ONLY + """
SELECT word, count(*)::BIGINT AS word_count FROM (
  SELECT unnest(regexp_extract_all(title, '[^ \\t\\n\\r\\f]+')) AS word FROM catalog) GROUP BY word"""

MERGE_WORD_COUNTS = _with(TOKENS_TEXT) + """
SELECT word, count_if(src = 't')::BIGINT AS text_count, count_if(src = 'd')::BIGINT AS documents_count,
       count(*)::BIGINT AS word_count FROM (
  SELECT word, 't' AS src FROM text_tokens UNION ALL
  SELECT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')), 'd' FROM documents
  WHERE text IS NOT NULL) GROUP BY word"""

DOCUMENT_FREQUENCY = _with(TOKENS_TEXT) + """
SELECT word, count(DISTINCT path)::BIGINT AS n_files, count(*)::BIGINT AS word_count
FROM text_tokens GROUP BY word"""

INVERTED_INDEX = _with(TOKENS_TEXT) + """
SELECT word, list_sort(list_distinct(list(path))) AS paths FROM text_tokens GROUP BY word"""

TOP_WORDS_PER_FILE = _with(TOKENS_TEXT) + """
SELECT path, rank, word, word_count FROM (
  SELECT path, word, word_count,
         row_number() OVER (PARTITION BY path ORDER BY word_count DESC, word)::INT AS rank
  FROM (SELECT path, word, count(*)::BIGINT AS word_count FROM text_tokens GROUP BY 1, 2))
WHERE rank <= 5"""

BIGRAM_COUNT = """
SELECT t[i] AS first, t[i + 1] AS second, count(*)::BIGINT AS n FROM (
  SELECT t, unnest(range(1, len(t))) AS i FROM (
    SELECT regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM text_lines))
GROUP BY 1, 2"""

LINE_STATS_PER_FILE = """
SELECT path, count(*)::BIGINT AS n_lines, count_if(n = 0)::BIGINT AS n_blank,
       sum(n)::BIGINT AS n_tokens, sum(c)::BIGINT AS n_chars, max(c)::BIGINT AS max_line_chars
FROM (SELECT path, len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS n, length(line) AS c
      FROM text_lines) GROUP BY path"""

TEXT_DUPLICATE_LINES = """
SELECT line, count(*)::BIGINT AS n, count(DISTINCT path)::BIGINT AS n_files, min(path) AS first_path
FROM text_lines WHERE len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) > 0
GROUP BY line HAVING count(*) >= 2"""

DUPLICATE_TEXT_FILES = """
WITH content AS (SELECT path, list(line ORDER BY line_no) AS lines, count(*)::BIGINT AS n_lines
                 FROM text_lines GROUP BY path),
g AS (SELECT path, n_lines, min(path) OVER (PARTITION BY lines) AS same_as FROM content)
SELECT path, same_as, n_lines FROM g WHERE path <> same_as"""

# Exact distinct counts, the values the estimating jobs approximate.
DISTINCT_TOKENS = _with(TOKENS_TEXT) + """
SELECT count(*)::BIGINT AS n_tokens, count(DISTINCT word)::DOUBLE AS est_distinct FROM text_tokens"""

DISTINCT_RATERS = RATINGS_ONLY + """
SELECT movie_id, count(DISTINCT user_id)::DOUBLE AS est_users FROM ratings
WHERE user_id IS NOT NULL GROUP BY movie_id"""

TITLE_SEARCH_INDEX = MOVIES_ONLY + """
SELECT word, count(*)::BIGINT AS n_movies, list_sort(list(movie_id)) AS movie_ids FROM (
  SELECT DISTINCT movie_id, lower(unnest(regexp_extract_all(title, '[\\p{L}\\p{Nd}]+'))) AS word
  FROM catalog) GROUP BY word"""


TOP_RATED_CHANGES = BOTH + """,
files AS (SELECT DISTINCT path FROM rating_lines),
after AS (
  SELECT f.path, r.movie_id, count(*)::BIGINT AS review_count, avg(rating) AS avg_rating
  FROM files f JOIN ratings r ON r.path <= f.path WHERE rating IS NOT NULL GROUP BY ALL),
status AS (
  SELECT *, review_count > 10 AND avg_rating > 4.0 AS top,
         lag(review_count > 10 AND avg_rating > 4.0, 1, false)
           OVER (PARTITION BY movie_id ORDER BY path) AS before FROM after)
SELECT path, movie_id, CASE WHEN top THEN 'entered' ELSE 'left' END AS change, title,
       review_count, avg_rating
FROM status LEFT JOIN catalog USING (movie_id) WHERE top <> before"""

GATED_RATINGS_LOAD = RATINGS_ONLY + """
SELECT * FROM ratings WHERE path NOT IN (
  SELECT path FROM rating_typed WHERE kind <> 'header' GROUP BY path
  HAVING count(*) FILTER (WHERE kind = 'rejected') * 1000 > count(*))"""

RATINGS_VERSUS_PRIOR_MEAN = RATINGS_ONLY + """,
events AS (
  SELECT DISTINCT user_id, movie_id, rating, ts, epoch_us(ts) AS moment FROM ratings
  WHERE user_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, movie_id, rating, ts,
       count(*) OVER m AS movie_n_before, avg(rating) OVER m AS movie_mean_before,
       count(*) OVER u AS user_n_before, avg(rating) OVER u AS user_mean_before
FROM events
WINDOW m AS (PARTITION BY movie_id ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def statements() -> dict:
    """Job name to SQL, for every job with a statement here."""
    names = {
        "popularity_ranking": POPULARITY_RANKING, "top_rated": TOP_RATED,
        "review_counts": REVIEW_COUNTS, "word_count": WORD_COUNT,
        "ingest_ratings": INGEST_RATINGS, "ingest_movies": INGEST_MOVIES,
        "join_titles": JOIN_TITLES, "tagged_union_counts": TAGGED_UNION_COUNTS,
        "rating_stats_per_movie": RATING_STATS_PER_MOVIE,
        "rating_histogram_per_movie": RATING_HISTOGRAM_PER_MOVIE,
        "exact_median_rating": EXACT_MEDIAN_RATING, "top_k_most_rated": TOP_K_MOST_RATED,
        "rank_by_count_dense": RANK_BY_COUNT_DENSE, "damped_mean_ranking": DAMPED_MEAN_RANKING,
        "long_tail_share": LONG_TAIL_SHARE, "unrated_movies": UNRATED_MOVIES,
        "orphan_ratings": ORPHAN_RATINGS, "controversial_movies": CONTROVERSIAL_MOVIES,
        "first_last_rating": FIRST_LAST_RATING, "genre_rating_stats": GENRE_RATING_STATS,
        "genre_percentile_rank": GENRE_PERCENTILE_RANK,
        "top_movies_per_genre": TOP_MOVIES_PER_GENRE, "movies_per_genre": MOVIES_PER_GENRE,
        "genre_pair_counts": GENRE_PAIR_COUNTS, "release_year_stats": RELEASE_YEAR_STATS,
        "top_rated_per_decade": TOP_RATED_PER_DECADE, "user_activity": USER_ACTIVITY,
        "daily_active_raters": DAILY_ACTIVE_RATERS, "user_genre_profile": USER_GENRE_PROFILE, "monthly_rating_trend": MONTHLY_RATING_TREND,
        "yearly_rating_distribution": YEARLY_RATING_DISTRIBUTION,
        "weekly_top_movies": WEEKLY_TOP_MOVIES,
        "cumulative_ratings_per_movie": CUMULATIVE_RATINGS_PER_MOVIE,
        "user_cohorts": USER_COHORTS, "user_sessions": USER_SESSIONS,
        "repeat_raters": REPEAT_RATERS, "latest_rating_upsert": LATEST_RATING_UPSERT,
        "mean_centered_ratings": MEAN_CENTERED_RATINGS, "user_rating_bias": USER_RATING_BIAS,
        "dedupe_rating_lines": DEDUPE_RATING_LINES,
        "top_rated_changes": TOP_RATED_CHANGES, "gated_ratings_load": GATED_RATINGS_LOAD,
        "ratings_versus_prior_mean": RATINGS_VERSUS_PRIOR_MEAN,
        "leave_last_out_split": LEAVE_LAST_OUT_SPLIT,
        "approx_rating_quantiles": RATING_QUANTILES,
        "frequent_movie_pairs": FREQUENT_MOVIE_PAIRS, "movie_similarity": MOVIE_SIMILARITY,
        "popularity_baseline_hits": POPULARITY_BASELINE_HITS, "catalog_upsert": CATALOG_UPSERT,
        "catalog_history": CATALOG_HISTORY, "file_load_audit": FILE_LOAD_AUDIT,
        "rejected_line_report": REJECTED_LINE_REPORT, "late_ratings_report": LATE_RATINGS_REPORT,
        "incremental_ratings_load": INCREMENTAL_RATINGS_LOAD,
        "conflicting_movie_ids": CONFLICTING_MOVIE_IDS, "shared_titles": SHARED_TITLES,
        "word_count_documents": WORD_COUNT_DOCUMENTS, "title_word_count": TITLE_WORD_COUNT,
        "merge_word_counts": MERGE_WORD_COUNTS, "document_frequency": DOCUMENT_FREQUENCY,
        "inverted_index": INVERTED_INDEX, "top_words_per_file": TOP_WORDS_PER_FILE,
        "bigram_count": BIGRAM_COUNT, "line_stats_per_file": LINE_STATS_PER_FILE,
        "text_duplicate_lines": TEXT_DUPLICATE_LINES, "duplicate_text_files": DUPLICATE_TEXT_FILES,
        "title_search_index": TITLE_SEARCH_INDEX,
    }
    return names
