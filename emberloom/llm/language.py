"""Bayesian language identification from a document's text, declared language and host.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The last two factors are estimated from the corpus itself, with each text casting a soft vote based
on its character trigrams. Votes are smoothed hierarchically: host towards domain, domain towards
top-level domain (TLD), and TLD towards the corpus distribution, reweighted by the TLD's language.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberloom.functions.vectors import constant, elementwise
from emberloom.llm.frames import ROW, ascii_lower, bind, unwrap_rows, wrap_rows
from emberloom.llm.letter_model import UNDETERMINED, TrigramModel
from emberloom.operators.joins import join_dimension
from emberloom.session import checkpoint

# Country-code TLDs whose sites are mostly in one language.
LANGUAGE_TLDS = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
_TLD_ODDS = 10.0
# The assumed accuracy of language declarations before observing the corpus.
_DECLARATION_RELIABILITY = 0.8
# The fraction of prior mass spread uniformly over all classes, so no host rules out a language.
_PRIOR_SMOOTHING = 0.01
# The number of trailing hostname labels at each parent domain level, broadest first.
_PARENT_DOMAIN_LEVELS = {"suffix": 1, "domain": 2}
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


def declared_language(html: Column | str) -> Column:
    """Extract the primary language subtag from a page's html or meta element, or null if absent."""
    matches = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _DECLARATION_PATTERNS
    )
    return ascii_lower(F.coalesce(*matches))


def _multiply_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return bind(
            total, lambda denominator: F.transform(values, lambda x: x / denominator)
        )

    return bind(weights, normalize)


def _sum_votes(df: DataFrame, key: str, votes_col: str, num_classes: int) -> DataFrame:
    """Sum vote arrays element-wise by ``key`` into the column ``<key>_votes``."""
    summed = elementwise(f"sum({votes_col}[{{0}}])", num_classes)
    return df.groupBy(key).agg(summed.alias(f"{key}_votes"))


def _aggregate_host_votes(evidence: DataFrame, num_classes: int) -> DataFrame:
    """Return one row per host with the vote totals of the host, its domain and its TLD."""
    level_cols = {
        level: F.substring_index("host", ".", -n)
        for level, n in _PARENT_DOMAIN_LEVELS.items()
    }
    totals = host_votes = checkpoint(
        _sum_votes(evidence, "host", "vote", num_classes).withColumns(level_cols)
    )
    for level in _PARENT_DOMAIN_LEVELS:
        level_votes = checkpoint(
            _sum_votes(host_votes, level, "host_votes", num_classes)
        )
        totals = join_dimension(totals, level_votes, level, costly=True)
    return checkpoint(totals)


def _estimate_corpus_rates(
    evidence: DataFrame, num_classes: int, prior_strength: float
) -> tuple:
    """Estimate the class priors and ``P(declared | class)``, where row 0 means no declaration."""
    votes = np.zeros((num_classes + 1, num_classes))
    for declared, totals in _sum_votes(
        evidence, "declared", "vote", num_classes
    ).collect():
        votes[declared] = totals
    confusion = votes[1:] + prior_strength * (
        _DECLARATION_RELIABILITY * np.eye(num_classes)
        + (1 - _DECLARATION_RELIABILITY) / num_classes
    )
    class_priors = (votes.sum(axis=0) + 1) / (votes.sum() + num_classes)
    return class_priors, np.vstack(
        [np.ones(num_classes), confusion / confusion.sum(axis=0)]
    )


def _host_prior(
    model: TrigramModel, class_priors: np.ndarray, prior_strength: float
) -> Column:
    """Compute each row's leave-one-out prior from the :func:`_aggregate_host_votes` totals."""
    tld_hints = (
        F.col("suffix").isin(*LANGUAGE_TLDS.get(name, ())) for name in model.classes
    )
    odds = F.array(*(F.when(hint, _TLD_ODDS).otherwise(1.0) for hint in tld_hints))
    prior = _normalize_weights(_multiply_arrays(constant(class_priors), odds))
    for level in (*_PARENT_DOMAIN_LEVELS, "host"):
        other_votes = F.zip_with(
            f"{level}_votes", "vote", lambda total, vote: total - vote
        )
        prior = _normalize_weights(
            F.zip_with(other_votes, prior, lambda n, p: n + prior_strength * p)
        )
    return F.transform(
        prior,
        lambda p: (1 - _PRIOR_SMOOTHING) * p + _PRIOR_SMOOTHING / len(class_priors),
    )


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    host: Column | None = None,
    declared: Column | None = None,
    min_confidence: float = 0.65,
    prior_strength: float = 10.0,
    keep_text: bool = True,
) -> DataFrame:
    """Add the most probable ``language`` of each ``text``, its ``confidence`` and ``accepted``.

    ``host`` identifies a row's site or source, and ``declared`` is the language in its markup.
    ``prior_strength`` is the pseudocount that smooths each level of the prior towards its parent.
    A row is accepted if it is in one of the model's languages with at least ``min_confidence``.
    Texts are read once, in full; rows are then checkpointed, dropping the text unless ``keep_text``.

    Null, empty and letterless texts are ``und`` and not accepted. Null hosts count as one host, and
    null declarations are ignored. Ties go to the alphabetically first language. Duplicate rows each
    vote and get the same result. Empty input gives empty output.
    """
    num_classes = len(model.classes)
    class_names = F.lit(list(model.classes))
    null_string = F.lit(None).cast("string")
    host, declared = (
        null_string if column is None else column for column in (host, declared)
    )
    evidence = wrap_rows(
        docs,
        host=F.coalesce(host, F.lit("")),
        declared=F.array_position(class_names, declared),
        likelihoods=model.log_likelihoods("text"),
    )
    declared_index = F.when(F.col("declared") == 0, num_classes).otherwise(
        F.col("declared")
    )
    evidence = checkpoint(
        evidence.select(
            (F.col(ROW) if keep_text else F.col(ROW).dropFields("text")).alias(ROW),
            "host",
            F.coalesce(declared_index, F.lit(0)).cast("int").alias("declared"),
            _normalize_weights(F.transform("likelihoods", lambda x: F.exp(x))).alias(
                "vote"
            ),
        )
    )
    class_priors, declaration_probs = _estimate_corpus_rates(
        evidence, num_classes, prior_strength
    )
    likelihood = _multiply_arrays(
        F.col("vote"), constant(declaration_probs)[F.col("declared")]
    )
    posterior = _normalize_weights(
        _multiply_arrays(likelihood, _host_prior(model, class_priors, prior_strength))
    )
    scored = join_dimension(
        evidence, _aggregate_host_votes(evidence, num_classes), "host"
    )
    scored = scored.withColumn("posterior", posterior)

    confidence = F.array_max("posterior")
    language = F.element_at(
        class_names, F.array_position("posterior", confidence).cast("int")
    )
    accepted = (language != UNDETERMINED) & (confidence >= min_confidence)
    return unwrap_rows(
        scored, language=language, confidence=confidence, accepted=accepted
    )
