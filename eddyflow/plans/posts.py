"""Social posts: word counts, hashtags, tracked keywords and lexicon sentiment.

Tokenising is native (``split`` with a literal or a regular expression).
Word and hashtag counts explode tokens into group keys; the counts are
combinable, so a very frequent token is collapsed map-side before the
shuffle.  Sentiment is scored inside each row against a map literal built
from the caller's lexicon, then reduced to one score per post id with a
combinable ``max`` (re-delivered copies are identical).

Rankings use ``with_global_position`` rather than a single-partition
window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow import session
from eddyflow.functions import text as T
from eddyflow.operators import ranking, windows
from eddyflow.sources.tables import read_table, stream_table
from eddyflow.streaming import runner, sinks
from eddyflow.streaming.replay import replay

# Word valences for sentiment scoring (a caller's parameter; this is the default).
DEFAULT_LEXICON = {
    "good": 3, "great": 3, "love": 3, "happy": 3, "nice": 3, "win": 4,
    "bad": -3, "awful": -3, "hate": -3, "sad": -2, "delay": -1, "fail": -2,
}
# Language and keywords followed by the tracked-text job (defaults).
TRACKED_LANGUAGE = "en"
TRACKED_KEYWORDS = ("rain", "coffee")


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "posts")


def word_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of every single-space token of non-null texts."""
    words = posts.where(F.col("text").isNotNull()).select(F.explode(T.space_tokens(F.col("text"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def post_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running token counts; update mode emits changed counts each trigger."""
    session.prepare(spark)
    work = session.work_dir(spark, "post_word_count")
    counts = word_counts(stream_table(spark, data_dir, "posts"))
    out = runner.run_to_folder(counts, work, output_mode="update")
    return sinks.latest_per_key(sinks.read_batches(spark, out), ["word"])


def hashtag_rows(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per space-delimited hashtag occurrence."""
    return posts.where(F.col("text").isNotNull()).select(
        *keep, F.explode(T.hashtags(T.space_tokens(F.col("text")))).alias("hashtag")
    )


def hashtag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags by occurrences, most first, ties by code-point order."""
    counts = hashtag_rows(_posts(spark, data_dir)).groupBy("hashtag").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = ranking.with_global_position(counts, [F.col("occurrences").desc(), F.col("hashtag").asc()])
    return ranked.select("position", "hashtag", "occurrences")


def hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag counts per 50-second window sliding by 30 s of post time."""
    tags = hashtag_rows(_posts(spark, data_dir), keep=["created_at"])
    out = windows.sliding_window(tags, "created_at", "50 seconds", "30 seconds", ["hashtag"],
                                 [F.count(F.lit(1)).alias("occurrences")])
    return out.orderBy("window_start", F.col("occurrences").desc(), "hashtag")


def publish_hashtags(posts: DataFrame, sink, checkpoint: str) -> None:
    """Publish each hashtag of a stream of posts, with the post's id as the key.

    ``sink`` makes a foreachBatch writer from a transform of the batch, such as
    ``partial(sinks.topic_writer, servers, topic)``.
    """
    def messages(batch: DataFrame, batch_id: int) -> DataFrame:
        tags = F.explode(T.hashtags(T.whitespace_tokens(F.col("text"))))
        return batch.where("text IS NOT NULL").select(F.col("post_id").cast("string").alias("key"), tags.alias("value"))

    runner.drain(posts, checkpoint=checkpoint, foreach_batch=sink(messages))


def post_hashtag_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per whitespace-delimited hashtag occurrence, as published."""
    session.prepare(spark)
    work = session.work_dir(spark, "post_hashtag_messages")
    sink = partial(sinks.batch_folder_writer, f"{work}/messages")
    publish_hashtags(stream_table(spark, data_dir, "posts"), sink, f"{work}/checkpoint")
    return sinks.read_batches(spark, f"{work}/messages").select(F.col("key").cast("bigint").alias("post_id"), F.col("value").alias("hashtag"))


def tracked_posts(posts: DataFrame, language: str, keywords: Sequence[str]) -> DataFrame:
    """Posts in ``language`` (any case) mentioning a keyword (any case, substring)."""
    low = F.lower(F.col("text"))
    mention = F.lit(False)
    for k in keywords:
        mention = mention | low.contains(k.lower())
    cond = (F.lower(F.col("lang")) == language.lower()) & F.col("text").isNotNull() & (F.col("text") != "") & mention
    return posts.where(cond).select("post_id", "text")


def tracked_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """English posts mentioning rain or coffee."""
    return tracked_posts(_posts(spark, data_dir), TRACKED_LANGUAGE, TRACKED_KEYWORDS)


def score_posts(posts: DataFrame, lexicon: Mapping[str, int]) -> DataFrame:
    """Per-row lexicon score of lower-cased, whitespace-split text (0 for null)."""
    tokens = T.whitespace_tokens(F.lower(F.coalesce(F.col("text"), F.lit(""))))
    return posts.select("post_id", T.lexicon_score(tokens, lexicon).alias("score"))


def post_scores(posts: DataFrame, lexicon: Mapping[str, int]) -> DataFrame:
    """One score per distinct post id."""
    return score_posts(posts, lexicon).groupBy("post_id").agg(F.max("score").alias("score"))


def post_sentiment_score(spark: SparkSession, data_dir: str, lexicon: Mapping[str, int] | None = None) -> DataFrame:
    """Sentiment of each post: sum of word valences from the lexicon."""
    return post_scores(_posts(spark, data_dir), lexicon or DEFAULT_LEXICON)


def grade(score_col: str = "score"):
    s = F.col(score_col)
    return F.when(s < 0, F.lit("NEGATIVE")).when(s == 0, F.lit("NEUTRAL")).when(s > 0, F.lit("POSITIVE"))


def sentiment_grade_count(spark: SparkSession, data_dir: str, lexicon: Mapping[str, int] | None = None) -> DataFrame:
    """Posts per sentiment grade, scored per batch into a table, counted as a stream.

    Two aggregations in a row are not allowed in one streaming query, so the
    first query scores each micro-batch and appends the scores to a Parquet
    table; the second query reads that table as a stream, drops repeated
    post ids with its state, and keeps a complete-mode count per grade.
    """
    session.prepare(spark)
    lex = lexicon or DEFAULT_LEXICON
    work = session.work_dir(spark, "sentiment_grade_count")
    scored_dir = f"{work}/scores"

    score = sinks.batch_folder_writer(scored_dir, lambda batch, _: post_scores(batch, lex))
    runner.drain(stream_table(spark, data_dir, "posts"), checkpoint=f"{work}/score-checkpoint", foreach_batch=score)
    scores = spark.readStream.schema("post_id BIGINT, score BIGINT, batch_id INT").parquet(scored_dir)
    counts = (
        scores.dropDuplicates(["post_id"])
        .groupBy(grade().alias("grade"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    return sinks.latest_batch(spark, runner.run_to_folder(counts, f"{work}/count", output_mode="complete"))


MOOD_WINDOW_DAYS = 5
#: How long after a post another copy of it, or an older post, may arrive.
MOOD_DELAY_DAYS = 1
_DAY = 86_400_000_000  # microseconds


def hashtag_moods(posts: DataFrame, lexicon: Mapping[str, int]) -> DataFrame:
    """Posts and mean sentiment per hashtag over five-day windows that start every day.

    On a stream in append mode each window comes out once, when the watermark has
    passed its end.  A post delivered again counts once, and so does a hashtag
    that a post repeats.
    """
    tags = F.array_distinct(T.hashtags(T.whitespace_tokens(F.coalesce("text", F.lit("")))))
    score = T.lexicon_score(T.whitespace_tokens(F.lower(F.coalesce("text", F.lit("")))), lexicon)
    tagged = windows.first_deliveries(posts, ["post_id"], "created_at", f"{MOOD_DELAY_DAYS} days").select(
        "created_at", score.alias("score"), F.explode(tags).alias("hashtag")
    )
    measures = [F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score")]
    return windows.sliding_window(tagged, "created_at", f"{MOOD_WINDOW_DAYS} days", "1 day", ["hashtag"], measures)


def hashtag_mood_trend(spark: SparkSession, data_dir: str, lexicon: Mapping[str, int] | None = None) -> DataFrame:
    """The mood under each hashtag from day to day, each window published once it is complete.

    The stored posts arrive in the order of their times, so none is late, and the
    stream ends with an empty post that lets the last windows out.
    """
    session.prepare(spark)
    work, posts = session.work_dir(spark, "hashtag_mood_trend"), read_table(spark, data_dir, "posts")

    def advance() -> None:
        arrived = spark.readStream.schema(posts.schema).parquet(f"{work}/posts")
        runner.run_to_folder(hashtag_moods(arrived, lexicon or DEFAULT_LEXICON), work)

    gap = (MOOD_WINDOW_DAYS + MOOD_DELAY_DAYS + 1) * _DAY
    replay({f"{work}/posts": (posts, "created_at", "post_id")}, advance, marker=None, gap=gap)
    return spark.read.parquet(f"{work}/out")


WORD_COUNT_SQL = """
SELECT word, count(*) AS occurrences FROM (SELECT unnest(string_split(text, ' ')) AS word FROM posts WHERE text IS NOT NULL)
GROUP BY word
"""

_DUCK_SPACE_TAGS = "SELECT unnest(list_filter(string_split(text, ' '), lambda t: starts_with(t, '#'))) AS hashtag, created_at FROM posts WHERE text IS NOT NULL"

HASHTAG_COUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, hashtag) AS INTEGER) AS position, hashtag, count(*) AS occurrences
FROM ({_DUCK_SPACE_TAGS}) GROUP BY hashtag
"""

HASHTAG_TRENDS_SQL = f"""
WITH t AS ({_DUCK_SPACE_TAGS}), s AS (
  SELECT t.*, to_timestamp((floor(epoch_us(created_at) / 30000000) - k) * 30) AS window_start FROM t, range(0, 2) AS r(k))
SELECT window_start, window_start + INTERVAL 50 SECOND AS window_end, hashtag, count(*) AS occurrences
FROM s WHERE created_at < window_start + INTERVAL 50 SECOND GROUP BY ALL
"""

_DUCK_WS_SPLIT = "regexp_split_to_array(text, '[ \\t\\n\\r\\x0B\\f]+')"

HASHTAG_MESSAGES_SQL = f"""
SELECT post_id, unnest(list_filter({_DUCK_WS_SPLIT}, lambda t: t <> '' AND starts_with(t, '#'))) AS hashtag
FROM posts WHERE text IS NOT NULL
"""

TRACKED_TEXT_SQL = """
SELECT post_id, text FROM posts
WHERE lower(lang) = 'en' AND text IS NOT NULL AND text <> '' AND (contains(lower(text), 'rain') OR contains(lower(text), 'coffee'))
"""

_DUCK_LEXICON = ", ".join(f"('{k}', {v})" for k, v in DEFAULT_LEXICON.items())

SENTIMENT_SCORE_SQL = f"""
WITH p AS (SELECT DISTINCT post_id, text FROM posts),
t AS (SELECT post_id, unnest(regexp_split_to_array(lower(COALESCE(text, '')), '[ \\t\\n\\r\\x0B\\f]+')) AS tok FROM p),
lex(word, v) AS (VALUES {_DUCK_LEXICON})
SELECT p.post_id, CAST(COALESCE(s.score, 0) AS BIGINT) AS score
FROM (SELECT DISTINCT post_id FROM p) p
LEFT JOIN (SELECT post_id, sum(v) AS score FROM t JOIN lex ON t.tok = lex.word GROUP BY post_id) s USING (post_id)
"""

GRADE_COUNT_SQL = f"""
SELECT CASE WHEN score < 0 THEN 'NEGATIVE' WHEN score = 0 THEN 'NEUTRAL' ELSE 'POSITIVE' END AS grade, count(*) AS posts
FROM ({SENTIMENT_SCORE_SQL}) GROUP BY 1
"""

MOOD_TREND_SQL = f"""
WITH t AS (
  SELECT DISTINCT post_id, created_at, unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\x0B\\f]+')) AS hashtag FROM posts
), s AS (
  SELECT t.*, score, epoch_us(created_at) // 86400000000 - k AS day FROM t JOIN ({SENTIMENT_SCORE_SQL}) USING (post_id), range(5) r(k)
  WHERE starts_with(hashtag, '#')
)
SELECT to_timestamp(day * 86400) AS window_start, to_timestamp((day + 5) * 86400) AS window_end, hashtag,
       count(*) AS posts, avg(score) AS mean_score
FROM s GROUP BY ALL
"""
