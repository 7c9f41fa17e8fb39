"""Text features and spam models for the ``mail_messages`` table."""

from pyspark.sql import DataFrame, SparkSession

from emberloom.functions.text import normalize_text
from emberloom.jobs.mail import SPAM_MODEL, training_messages
from emberloom.operators.batches import repartition_for_parallelism
from emberloom.operators.term_models import (
    classify_texts,
    load_term_model,
    term_svm_fit,
)
from emberloom.operators.terms import (
    Vocabulary,
    build_vocabulary,
    encode_terms,
    stem_corpus,
    top_terms,
)
from emberloom.plans.inputs import in_split, load_side_input, load_weights
from emberloom.sources.runs import start_run
from emberloom.sources.tables import load_table
from emberloom.sources.text import parse_dictionary, write_dictionary


def _load_message_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        load_table(spark, data_dir, "mail_messages").select("message_id", "body")
    )


def _load_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary(parse_dictionary(load_side_input(spark, data_dir, "vocabulary")))


NORMALIZED_MAIL_SQL = r"""
    SELECT message_id, lower(replace(body, 'İ', 'i' || chr(775)))
        .regexp_replace('<[^<>]+>', ' ', 'g')
        .regexp_replace('[0-9]+', 'number', 'g')
        .regexp_replace('https?://[^[:space:]]*', 'httpaddr', 'g')
        .regexp_replace('[^[:space:]]+@[^[:space:]]+', 'emailaddr', 'g')
        .regexp_replace('[$]+', 'dollar', 'g') AS normalized
    FROM mail_messages
"""


def mail_normalized_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase messages, strip markup, and replace numbers, URLs and emails with placeholders."""
    return _load_message_bodies(spark, data_dir).select(
        "message_id", normalize_text("body").alias("normalized")
    )


# Porter stemmer implemented with regexes. A consonant y is marked as Y until the final lowercasing.
_STEMS_SQL = r"""
    SELECT word, if(length(word) < 3, word, lower(step5b)) AS stem
    FROM (SELECT DISTINCT word FROM words),
    LATERAL (SELECT word.regexp_replace('(^|[aeiouy])y', '\1Y', 'g')
        .regexp_replace('(ss|i)es$|([^s])s$', '\1\2') AS step1a),
    LATERAL (SELECT regexp_extract(step1a, '^(.*[aeiouy].*)(ed|ing)$', 1) AS bare),
    LATERAL (SELECT CASE
        WHEN step1a LIKE '%eed' THEN regexp_replace(step1a, '([aeiouy][^aeiouy].*ee)d$', '\1')
        WHEN bare = '' THEN step1a
        WHEN bare SIMILAR TO '.*(at|bl|iz)|[^aeiouy]+[aeiouy][^aeiouywxY]' THEN bare || 'e'
        WHEN lower(bare[-1]) = bare[-2] AND bare[-1] SIMILAR TO '[^aeiouylsz]' THEN bare[:-2]
        ELSE bare END AS step1b),
    LATERAL (SELECT regexp_replace(step1b, '([aeiouy].*)[yY]$', '\1i') AS step1c),
    LATERAL (SELECT regexp_extract(step1c, '(ational|tional|enci|anci|izer|bli|alli|entli|eli|ousli'
        || '|ization|ation|ator|alism|iveness|fulness|ousness|aliti|iviti|biliti|logi)$') AS two),
    LATERAL (SELECT step1c[:length(step1c) - length(two)] AS base2),
    LATERAL (SELECT base2 || CASE
        WHEN NOT regexp_matches(base2, '[aeiouy][^aeiouy]') THEN two
        WHEN two SIMILAR TO 'at.*|iz.*|iv.*|bli' THEN two[:2] || 'e'
        WHEN two = 'biliti' THEN 'ble'
        WHEN two SIMILAR TO '.nci' THEN two[:3] || 'e'
        ELSE regexp_extract(two, '^(tion|al|ent|e|ous|ful|log)') END AS step2),
    LATERAL (SELECT regexp_replace(step2,
        '([aeiouy][^aeiouy].*)(?:(ic)(?:ate|iti|al)|(al)ize|ative|ful|ness)$', '\1\2\3') AS step3),
    LATERAL (SELECT regexp_replace(step3, '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent'
        || '|([st])ion|ou|ism|ate|iti|ous|ive|ize)$', '\1') AS base4),
    LATERAL (SELECT if(base4 SIMILAR TO '(.*[aeiouy][^aeiouy]){2}.*', base4, step3) AS step4),
    LATERAL (SELECT if(step4 SIMILAR TO '[^aeiouy]+[aeiouy][^aeiouywxY]e', step4,
        regexp_replace(step4, '([aeiouy][^aeiouy].*)e$', '\1')) AS step5a),
    LATERAL (SELECT if(step5a SIMILAR TO '(.*[aeiouy][^aeiouy]){2}.*',
        regexp_replace(step5a, 'll$', 'l'), step5a) AS step5b)
"""

MAIL_STEMS_SQL = rf"""
    WITH pieces AS (
        SELECT message_id, normalized
            .regexp_split_to_array('[ \n\r@$/#.\-:&*+=\[\]?!(){{}},''">_<;%]')
            .list_transform(lambda piece: regexp_replace(piece, '[^a-z0-9]', '', 'g'))
            .list_filter(lambda piece: piece <> '') AS kept
        FROM ({NORMALIZED_MAIL_SQL})
    ),
    words AS MATERIALIZED (
        SELECT message_id, (generate_subscripts(kept, 1) - 1)::INTEGER AS pos, unnest(kept) AS word
        FROM pieces
    )
    SELECT message_id, pos, word, stem FROM words JOIN ({_STEMS_SQL}) USING (word)
"""


def mail_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and stem each message into ``(message_id, pos, word, stem)`` rows."""
    return stem_corpus(_load_message_bodies(spark, data_dir), "body")


TERM_POSITIONS_SQL = f"""
    SELECT message_id, pos, word, term_id
    FROM ({MAIL_STEMS_SQL}) JOIN (
        SELECT split_part(line, chr(9), 1)::INTEGER AS term_id, split_part(line, chr(9), 2) AS stem
        FROM side_lists WHERE list_name = 'vocabulary'
    ) USING (stem)
"""


def mail_term_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ``(message_id, pos, word, term_id)`` row per vocabulary term occurrence."""
    terms = encode_terms(
        mail_stems(spark, data_dir), _load_vocabulary(spark, data_dir).entries
    )
    return terms.select("message_id", "pos", "word", "term_id")


VOCABULARY_SQL = f"""
    SELECT (row_number() OVER (ORDER BY stem))::INTEGER AS term_id, stem, n
    FROM (
        SELECT stem, count(*) AS n FROM ({MAIL_STEMS_SQL}) JOIN mail_messages USING (message_id)
        WHERE split = 'train' GROUP BY stem ORDER BY n DESC, stem DESC LIMIT 1899
    )
"""


def mail_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None, size: int = 1899
) -> DataFrame:
    """Assign IDs to the most frequent stems in the training split and write a vocabulary file."""
    train = repartition_for_parallelism(
        load_table(spark, data_dir, "mail_messages").filter(in_split("train"))
    )
    with start_run(spark, output) as run:
        terms = run.write_table("terms", build_vocabulary(train, "body", size))
        sorted_terms = terms.coalesce(1).sortWithinPartitions("term_id")
        write_dictionary(sorted_terms, run.path("vocabulary"), "term_id", "stem")
    return terms


SPAM_SCORES_SQL = f"""
    SELECT message_id, sum(weight) AS margin, (margin >= 0)::INTEGER AS prediction
    FROM (
        SELECT message_id, term_id AS j FROM ({TERM_POSITIONS_SQL})
        UNION SELECT message_id, 0 FROM mail_messages
    )
    JOIN model_weights USING (j)
    WHERE matrix = 'spam' GROUP BY message_id
"""


def spam_scoring(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Validate the stored spam model against the vocabulary, then classify every message."""
    vocabulary = _load_vocabulary(spark, data_dir)
    theta = load_term_model(
        load_weights(spark, data_dir, model), SPAM_MODEL, vocabulary
    )
    return classify_texts(
        _load_message_bodies(spark, data_dir), "body", vocabulary, theta
    )


def spam_top_terms(
    spark: SparkSession, data_dir: str, n: int = 15, c: float = 0.1
) -> DataFrame:
    """Train the spam model and return the ``n`` terms most predictive of spam."""
    vocabulary = _load_vocabulary(spark, data_dir)
    train = repartition_for_parallelism(
        training_messages(load_table(spark, data_dir, "mail_messages"))
    )
    encoded = vocabulary.encode(train.select("message_id", "target", "body"), "body")
    return top_terms(vocabulary, term_svm_fit(encoded, vocabulary.size, c), n)
