"""Reference SQL (DuckDB dialect) stating what the analysis and thread jobs
return, over views named after the tables.  Tests compare the jobs with it.
"""

from __future__ import annotations

from threadscope.plans.reports import _TOKENS_SQL

TOKENS = _TOKENS_SQL.format(field="body")


def _ngram_sql(n: int, by: str) -> str:
    grp = "'ALL'" if by == "*" else by
    grp_filter = "" if by == "*" else f"AND {by} IS NOT NULL"
    return f"""
WITH src AS (
  SELECT {grp} AS grp, {TOKENS} AS t FROM comments WHERE body IS NOT NULL {grp_filter}
), grams AS (
  SELECT grp, unnest(list_transform(range(1, len(t) - {n} + 2),
                                    lambda i: array_to_string(t[i:i + {n} - 1], ' '))) AS term
  FROM src WHERE len(t) >= {n}
), counts AS (
  SELECT grp, term, count(*) AS n FROM grams GROUP BY grp, term
), ranked AS (
  SELECT grp, term, n,
         CAST(row_number() OVER (PARTITION BY grp ORDER BY n DESC, term ASC) AS BIGINT) AS rnk
  FROM counts
)
SELECT grp, term, n, rnk FROM ranked WHERE rnk <= 10
"""


TOP_BIGRAMS_SQL = _ngram_sql(2, "*")
TOP_TRIGRAMS_SQL = _ngram_sql(3, "*")
TOP_FOURGRAMS_SQL = _ngram_sql(4, "*")
TOP_BIGRAMS_BY_SUBREDDIT_SQL = _ngram_sql(2, "subreddit")

COMMENT_TOKENS_SQL = f"""
SELECT id, subreddit, CAST(pos AS BIGINT) AS pos, term FROM (
  SELECT id, subreddit, unnest(t) AS term, unnest(range(1, len(t) + 1)) AS pos
  FROM (SELECT id, subreddit, {TOKENS} AS t FROM comments WHERE body IS NOT NULL)
)
"""

TERM_GILD_LIFT_SQL = f"""
WITH k AS (
  SELECT list_distinct({TOKENS}) AS t, CASE WHEN gilded > 0 THEN 1 ELSE 0 END AS g
  FROM comments WHERE body IS NOT NULL AND gilded IS NOT NULL
), base AS (SELECT avg(g) AS r FROM k),
per AS (
  SELECT term, count(*) AS n_comments, CAST(sum(g) AS BIGINT) AS n_gilded
  FROM (SELECT unnest(t) AS term, g FROM k) GROUP BY term HAVING count(*) >= 50
)
SELECT term, n_comments, n_gilded, n_gilded / n_comments AS gild_rate,
       CASE WHEN base.r > 0 THEN (n_gilded / n_comments) / base.r END AS lift
FROM per, base
"""

_GILD_RATE = "avg(CASE WHEN gilded IS NULL THEN NULL WHEN gilded > 0 THEN 1.0 ELSE 0.0 END)"

CONTROVERSY_PROFILE_BY_SUBREDDIT_SQL = f"""
SELECT subreddit AS grp, controversiality > 0 AS controversial, count(*) AS n,
       avg(length(body)) AS avg_length, avg(score) AS avg_score, {_GILD_RATE} AS gild_rate
FROM comments WHERE controversiality IS NOT NULL AND subreddit IS NOT NULL
GROUP BY 1, 2
"""

VOTE_TENDENCY_BY_SUBREDDIT_SQL = """
SELECT grp, total_ups, total_downs,
       CASE WHEN total_ups + total_downs <> 0 THEN total_ups / (total_ups + total_downs) END AS up_share
FROM (SELECT subreddit AS grp, CAST(sum(ups) AS BIGINT) AS total_ups,
             CAST(sum(downs) AS BIGINT) AS total_downs
      FROM comments WHERE ups IS NOT NULL AND downs IS NOT NULL AND subreddit IS NOT NULL
      GROUP BY 1)
"""

KEYWORD_SCORE_BY_SUBREDDIT_SQL = """
SELECT subreddit AS grp, contains(body, 'AMAZING!') AS has_keyword, count(*) AS n,
       avg(score) AS avg_score
FROM comments WHERE body IS NOT NULL AND score IS NOT NULL AND subreddit IS NOT NULL
GROUP BY 1, 2
"""

_TITLE = "regexp_replace(split_part(body, chr(10), 1), chr(13) || '$', '')"

TITLE_KEYWORD_SCORE_SQL = f"""
SELECT k.term AS keyword, contains({_TITLE}, k.term) AS has_keyword, count(*) AS n,
       avg(score) AS avg_score
FROM comments c, (SELECT DISTINCT term FROM term_lists WHERE list_name = 'keywords') k
WHERE body IS NOT NULL AND score IS NOT NULL
GROUP BY 1, 2
"""

DISTINCT_AUTHORS_BY_SUBREDDIT_SQL = """
SELECT subreddit AS grp, count(DISTINCT author) AS n_authors
FROM comments WHERE subreddit IS NOT NULL AND author IS NOT NULL GROUP BY 1
"""


def _length_sql(by: str, title: bool) -> str:
    grp = "'ALL'" if by == "*" else by
    grp_filter = "" if by == "*" else f"AND {by} IS NOT NULL"
    text = _TITLE if title else "body"
    return (f"SELECT {grp} AS grp, CAST(length({text}) AS BIGINT) AS length, count(*) AS n, "
            f"avg(score) AS avg_score FROM comments "
            f"WHERE body IS NOT NULL AND score IS NOT NULL {grp_filter} GROUP BY 1, 2")


SCORE_BY_BODY_LENGTH_SQL = _length_sql("*", False)
SCORE_BY_BODY_LENGTH_BY_SUBREDDIT_SQL = _length_sql("subreddit", False)
SCORE_BY_TITLE_LENGTH_SQL = _length_sql("*", True)
SCORE_BY_TITLE_LENGTH_BY_SUBREDDIT_SQL = _length_sql("subreddit", True)


def _pearson_sql(points: str, x: str, y: str) -> str:
    return f"""
SELECT grp, count(*) AS n_points,
       CASE WHEN count(*) >= 2 AND stddev_samp({x}) * stddev_samp({y}) > 0
            THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END AS corr
FROM ({points}) GROUP BY grp
"""


BODY_LENGTH_SCORE_CORRELATION_SQL = _pearson_sql(SCORE_BY_BODY_LENGTH_BY_SUBREDDIT_SQL,
                                                 "length", "avg_score")
TITLE_LENGTH_SCORE_CORRELATION_SQL = _pearson_sql(SCORE_BY_TITLE_LENGTH_SQL, "length", "avg_score")

SUBREDDIT_SCORECARD_SQL = f"""
SELECT subreddit AS grp, count(*) AS n_comments, count(DISTINCT author) AS n_authors,
       avg(score) AS avg_score, {_GILD_RATE} AS gild_rate,
       CAST(coalesce(sum(CASE WHEN ups + downs > 0 THEN ups + downs END), 0) AS BIGINT) AS votes,
       CASE WHEN sum(CASE WHEN ups IS NOT NULL AND downs IS NOT NULL THEN ups + downs END) <> 0
            THEN sum(CASE WHEN ups IS NOT NULL AND downs IS NOT NULL THEN ups END)
                 / sum(CASE WHEN ups IS NOT NULL AND downs IS NOT NULL THEN ups + downs END)
       END AS up_share
FROM comments WHERE subreddit IS NOT NULL GROUP BY 1
"""

AUTHOR_SCORECARD_SQL = """
SELECT author AS grp, count(*) AS n_comments, count(DISTINCT subreddit) AS n_subreddits,
       avg(score) AS avg_score, count(*) FILTER (WHERE gilded > 0) AS n_gilded,
       CAST(sum(gilded) AS BIGINT) AS total_gildings,
       min(created_utc) AS first_seen, max(created_utc) AS last_seen
FROM comments WHERE author IS NOT NULL GROUP BY 1
"""

_UTC = "make_timestamp(created_utc * 1000000)"

MONTHLY_ACTIVITY_BY_SUBREDDIT_SQL = f"""
SELECT subreddit AS grp, strftime({_UTC}, '%Y-%m') AS month, count(*) AS n_comments,
       count(DISTINCT author) AS n_authors, avg(score) AS avg_score
FROM comments WHERE created_utc IS NOT NULL AND subreddit IS NOT NULL GROUP BY 1, 2
"""

HOURLY_ACTIVITY_SQL = f"""
SELECT CAST(isodow({_UTC}) AS BIGINT) AS weekday, CAST(hour({_UTC}) AS BIGINT) AS hour,
       count(*) AS n_comments, avg(score) AS avg_score
FROM comments WHERE created_utc IS NOT NULL GROUP BY 1, 2
"""

DELETED_SHARE_BY_SUBREDDIT_SQL = """
SELECT subreddit AS grp, count(*) AS n_comments,
       avg(CASE WHEN author = '[deleted]' THEN 1.0 ELSE 0.0 END) AS deleted_author_share,
       avg(CASE WHEN body IN ('[deleted]', '[removed]') THEN 1.0 ELSE 0.0 END) AS removed_body_share
FROM comments WHERE subreddit IS NOT NULL GROUP BY 1
"""

TOP_REPEATED_BODIES_SQL = f"""
WITH t AS (
  SELECT array_to_string({TOKENS}, ' ') AS text, id, author, subreddit
  FROM comments WHERE body IS NOT NULL
), per AS (
  SELECT text, count(DISTINCT id) AS n_ids, count(DISTINCT author) AS n_authors,
         count(DISTINCT subreddit) AS n_subreddits
  FROM t WHERE text <> '' AND text NOT IN ('deleted', 'removed') GROUP BY text
)
SELECT text, n_ids, n_authors, n_subreddits,
       CAST(row_number() OVER (ORDER BY n_ids DESC, text ASC) AS BIGINT) AS rnk
FROM per ORDER BY rnk LIMIT 20
"""

SUBREDDIT_AUTHOR_OVERLAP_SQL = """
WITH p AS (
  SELECT DISTINCT author, subreddit FROM comments
  WHERE author IS NOT NULL AND subreddit IS NOT NULL AND author <> '[deleted]'
), sizes AS (SELECT subreddit, count(*) AS size FROM p GROUP BY 1),
shared AS (
  SELECT a.subreddit AS sub_a, b.subreddit AS sub_b, count(*) AS shared
  FROM p a JOIN p b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY 1, 2
)
SELECT sub_a, sub_b, shared, shared / (sa.size + sb.size - shared) AS jaccard
FROM shared JOIN sizes sa ON sa.subreddit = sub_a JOIN sizes sb ON sb.subreddit = sub_b
"""

WORD_COOCCURRENCE_TOP_PAIRS_SQL = f"""
WITH d AS (
  SELECT row_number() OVER () AS doc, list_distinct({TOKENS}) AS t
  FROM comments WHERE body IS NOT NULL
), w AS (SELECT doc, unnest(t) AS term FROM d),
pairs AS (
  SELECT a.term AS w1, b.term AS w2, count(*) AS n
  FROM w a JOIN w b ON a.doc = b.doc AND a.term < b.term GROUP BY 1, 2
)
SELECT w1, w2, n, CAST(row_number() OVER (ORDER BY n DESC, w1 ASC, w2 ASC) AS BIGINT) AS rnk
FROM pairs ORDER BY rnk LIMIT 20
"""

# --- reply threads -------------------------------------------------------------------

_NODES = """
nodes AS (
  SELECT name, min(parent_id) AS parent_id, min(link_id) AS link_id,
         min(subreddit) AS subreddit, min(author) AS author, min(created_utc) AS created_utc
  FROM comments WHERE name IS NOT NULL GROUP BY name
)"""

_WALK = _NODES + """,
walk(name, root, depth) AS (
  SELECT name, name, 0 FROM nodes WHERE parent_id = link_id
  UNION ALL
  SELECT c.name, w.root, w.depth + 1
  FROM nodes c JOIN walk w ON c.parent_id = w.name
  WHERE c.parent_id <> c.link_id OR c.link_id IS NULL
),
pos AS (
  SELECT n.*, w.root, CAST(w.depth AS BIGINT) AS depth
  FROM nodes n LEFT JOIN walk w ON n.name = w.name
)"""

THREAD_POSITIONS_SQL = "WITH RECURSIVE " + _WALK + """
SELECT name, link_id, root, depth FROM pos
"""

COMMENTS_PER_ROOT_BY_SUBREDDIT_SQL = "WITH RECURSIVE " + _WALK + """
, sizes AS (SELECT root, count(*) AS size FROM pos WHERE root IS NOT NULL GROUP BY root)
SELECT r.subreddit AS grp, count(*) AS n_roots, avg(s.size) AS avg_comments_per_root
FROM pos r JOIN sizes s ON s.root = r.name
WHERE r.depth = 0 AND r.subreddit IS NOT NULL GROUP BY 1
"""

_DEPTH_ROWS = """
, rows AS (
  SELECT c.subreddit, c.score, p.depth FROM comments c JOIN pos p ON c.name = p.name
  WHERE c.score IS NOT NULL AND p.depth IS NOT NULL
)"""

_DEPTH_POINTS = """
SELECT 'ALL' AS grp, depth, count(*) AS n, avg(score) AS avg_score FROM rows GROUP BY 1, 2
UNION ALL
SELECT subreddit AS grp, depth, count(*) AS n, avg(score) AS avg_score
FROM rows WHERE subreddit IS NOT NULL GROUP BY 1, 2
"""

SCORE_BY_DEPTH_SQL = "WITH RECURSIVE " + _WALK + _DEPTH_ROWS + _DEPTH_POINTS

DEPTH_SCORE_CORRELATION_SQL = (
    "WITH RECURSIVE " + _WALK + _DEPTH_ROWS + ", points AS (" + _DEPTH_POINTS + ")"
    + _pearson_sql("SELECT * FROM points", "depth", "avg_score"))

THREAD_SUBTREE_SIZES_SQL = "WITH RECURSIVE " + _WALK + """
, up(name, anc) AS (
  SELECT name, name FROM pos WHERE depth IS NOT NULL
  UNION ALL
  SELECT u.name, p.parent_id FROM up u JOIN pos p ON p.name = u.anc WHERE p.depth > 0
)
SELECT p.name, p.depth, count(*) AS subtree_size
FROM pos p JOIN up u ON u.anc = p.name WHERE p.depth IS NOT NULL GROUP BY p.name, p.depth
"""

MAX_DEPTH_BY_SUBREDDIT_SQL = "WITH RECURSIVE " + _WALK + """
SELECT subreddit AS grp, count(*) AS n_nodes, count(DISTINCT link_id) AS n_threads,
       max(depth) AS max_depth
FROM pos WHERE depth IS NOT NULL AND subreddit IS NOT NULL GROUP BY 1
"""

REPLY_LATENCY_BY_SUBREDDIT_SQL = "WITH " + _NODES + """
SELECT r.subreddit AS grp, count(*) AS n_replies,
       avg(r.created_utc - p.created_utc) AS avg_latency,
       max(r.created_utc - p.created_utc) AS max_latency
FROM nodes r JOIN nodes p ON r.parent_id = p.name
WHERE r.parent_id LIKE 't1\\_%' ESCAPE '\\' AND r.created_utc IS NOT NULL
  AND p.created_utc IS NOT NULL AND r.subreddit IS NOT NULL
GROUP BY 1
"""

TOP_REPLY_PAIRS_SQL = "WITH " + _NODES + """
, pairs AS (
  SELECT r.author AS replier, p.author AS parent_author, count(*) AS n
  FROM nodes r JOIN nodes p ON r.parent_id = p.name
  WHERE r.author IS NOT NULL AND p.author IS NOT NULL GROUP BY 1, 2
)
SELECT replier, parent_author, n,
       CAST(row_number() OVER (ORDER BY n DESC, replier ASC, parent_author ASC) AS BIGINT) AS rnk
FROM pairs ORDER BY rnk LIMIT 20
"""

# --- legacy result files ---------------------------------------------------------------

RANK_TERM_COUNT_FILES_SQL = r"""
WITH f AS (
  SELECT string_split(line, chr(9)) AS parts FROM result_lines
  WHERE folder = 'wc_body_group_by_subreddit'
), v AS (
  SELECT parts[1] AS k, parts[2] AS c FROM f
  WHERE len(parts) = 2 AND contains(parts[1], '_') AND regexp_matches(parts[2], '^[0-9]+$')
    AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
), s AS (
  SELECT regexp_extract(k, '^(.*)_([^_]*)$', 1) AS grp, regexp_extract(k, '^(.*)_([^_]*)$', 2) AS term,
         CAST(c AS BIGINT) AS n FROM v
), r AS (
  SELECT grp, term, n,
         CAST(row_number() OVER (PARTITION BY grp ORDER BY n DESC, term ASC) AS BIGINT) AS rnk
  FROM s WHERE term <> ''
)
SELECT grp, term, n, rnk FROM r WHERE rnk <= 10
"""

RANK_INTEGER_METRIC_FILES_SQL = r"""
WITH f AS (SELECT string_split(line, chr(9)) AS parts FROM result_lines
           WHERE folder = 'vote_count_subreddit')
SELECT parts[1] AS grp, CAST(parts[2] AS BIGINT) AS metric FROM f
WHERE len(parts) = 2 AND regexp_matches(parts[2], '^-?[0-9]+$') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
ORDER BY metric DESC, grp ASC
"""

RANK_DECIMAL_METRIC_FILES_SQL = r"""
WITH f AS (SELECT string_split(line, chr(9)) AS parts FROM result_lines
           WHERE folder = 'average_score_subreddit')
SELECT parts[1] AS grp, CAST(parts[2] AS DOUBLE) AS metric FROM f
WHERE len(parts) = 2 AND regexp_matches(parts[2], '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$')
  AND isfinite(CAST(parts[2] AS DOUBLE))
ORDER BY metric DESC, grp ASC
"""

TOP_TRIGRAMS_BY_SUBREDDIT_SQL = _ngram_sql(3, "subreddit")

AUTHOR_RETENTION_BY_COHORT_SQL = """
WITH active AS (
  SELECT DISTINCT author, date_trunc('month', make_timestamp(created_utc * 1000000)) AS m
  FROM comments WHERE author <> '[deleted]' AND created_utc IS NOT NULL
), first AS (SELECT author, min(m) AS c FROM active GROUP BY author),
sizes AS (SELECT c, count(*) AS cohort_size FROM first GROUP BY c)
SELECT strftime(c, '%Y-%m') AS cohort, date_diff('month', c, m) AS months_since, count(*) AS n_authors,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN first USING (author) JOIN sizes USING (c) GROUP BY c, m, cohort_size
"""

DISTINCTIVE_WORDS_BY_SUBREDDIT_SQL = f"""
WITH k AS (
  SELECT subreddit AS grp, unnest({TOKENS}) AS term FROM comments
  WHERE subreddit IS NOT NULL AND body IS NOT NULL
), c AS (SELECT grp, term, count(*) AS n FROM k GROUP BY grp, term),
s AS (
  SELECT grp, term, n, sum(n) OVER (PARTITION BY term) - n AS m, sum(n) OVER (PARTITION BY grp) AS gn,
         sum(n) OVER () AS total FROM c
), l AS (
  SELECT grp, term, n, 2 * (n * ln(n / (gn * ((n + m) / total)))
         + CASE WHEN m > 0 THEN m * ln(m / ((total - gn) * ((n + m) / total))) ELSE 0 END) AS score
  FROM s WHERE n * (total - gn) > m * gn
)
SELECT grp, term, n, score, row_number() OVER (PARTITION BY grp ORDER BY score DESC, term) AS rnk
FROM l QUALIFY rnk <= 10
"""
