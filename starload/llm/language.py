"""Language identification that combines evidence from a document's text, markup and URL.

    P(language | all) is proportional to P(text | language)
                                       * P(declared language | language)
                                       * P(language | suffix, domain, host)

The first factor is a naive Bayes model of letter 4-grams. The others are learned from the corpus
itself, by summing the text-only likelihoods per declared language and per host. A host's prior is
smoothed hierarchically: towards the rest of its domain, then the rest of its suffix, then the
corpus and the language of the suffix's country. As a result, text evidence dominates for long
texts, the host prior dominates for short ones, and declarations are weighted by observed accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm import markup
from starload.llm.batches import ID, count_features, map_texts
from starload.llm.hashing import byte_windows
from starload.llm.ragged import Ragged
from starload.llm.selection import ROW_KEY, with_row_key, exclude_rows
from starload.operators.lookup import lookup
from starload.sources.scratch import materialize, materialize_with_cleanup

# The label for noise and for any language the model does not know.
UNDETERMINED = "und"

# Country-code TLDs with a single dominant language.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "id": "id",
    "ie": "en",
    "il": "he",
    "ir": "fa",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pe": "es",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "th": "th",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_GRAM_BYTES, _BUCKET_BITS = 4, 18
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
# The probability mass that each language reserves for 4-grams not seen in training.
_UNSEEN = 0.01
# The prior probability that a declaration or country suffix is correct, before corpus evidence.
_UNSEEN_PSEUDOCOUNT = 0.8
# The weight of the parent-level prior, in documents, when smoothing a group's counts.
_SMOOTHING = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios of 4-grams against noise, per language and hash bucket."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @property
    def classes(self) -> tuple[str, ...]:
        return (*self.languages, UNDETERMINED)

    def likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's 4-gram count and its per-class likelihoods, normalized to sum to 1."""
        ngrams = _ngram_buckets(texts)
        logits = np.zeros((len(texts), len(self.classes)))
        for index, ratios in enumerate(self.log_ratios):
            # Each byte appears in four 4-grams, so divide to count its evidence only once.
            logits[:, index] = (
                ngrams.holding(ratios.take(ngrams.values)).sums(float) / _GRAM_BYTES
            )
        likelihoods = np.exp(logits - logits.max(axis=1, keepdims=True))
        likelihoods /= likelihoods.sum(axis=1, keepdims=True)
        sizes = np.full(len(texts), len(self.classes))
        return ngrams.sizes, Ragged.of_sizes(likelihoods.ravel(), sizes).to_lists()


def train_language_model(
    examples: DataFrame, most_languages: int = 64
) -> LanguageModel:
    """Fit the text model on the ``lang`` and ``text`` columns of all rows.

    Rows without a language are ignored. ``most_languages`` bounds the model size; a ValueError is
    raised if there are more distinct labels.
    """
    labelled = examples.select("lang", "text").where(F.col("lang") != UNDETERMINED)
    label_rows = labelled.select("lang").distinct().limit(most_languages + 1).collect()
    languages = tuple(sorted(row.lang for row in label_rows))
    if len(languages) > most_languages:
        raise ValueError(
            f"there are over {most_languages} languages; raise most_languages"
        )
    indexed = labelled.select(_position(languages, F.col("lang")), "text")
    counts = count_features(
        indexed,
        lambda texts: _ngram_buckets(texts).values,
        len(languages),
        2**_BUCKET_BITS,
    )
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    ratios = (1 - _UNSEEN) * frequencies * 2**_BUCKET_BITS + _UNSEEN
    return LanguageModel(languages, np.log(ratios).astype(np.float32))


def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    text: Column | str = "text",
    declared: Column | None = None,
    address: Column | None = None,
    keep: Sequence[str] = ID,
) -> DataFrame:
    """Predict each row's ``language`` and posterior ``confidence``, with the supporting evidence.

    The evidence columns are ``text_language`` (the text-only prediction), ``declared`` and
    ``host``. ``address`` is a URL or any source name. A null declaration is ignored, and all rows
    with a null address are treated as one host. A text with too few letters to form a 4-gram is
    ``und`` with a confidence of 0. Ties are broken alphabetically.
    """
    classes = model.classes
    null_string = F.lit(None).cast("string")
    evidence = rows.select(
        F.struct(*keep).alias("row"),
        (null_string if declared is None else declared).alias("declared"),
        markup.host_of(null_string if address is None else address).alias("host"),
        (F.col(text) if isinstance(text, str) else text).alias("text"),
    )
    columns = "n_grams BIGINT, likelihood ARRAY<DOUBLE>"
    scored = materialize(
        map_texts(evidence, model.likelihoods, columns, ["row", "declared", "host"])
    )
    has_text = F.col("n_grams") > 0
    non_empty = scored.where(has_text)

    with_declared_class = scored.withColumn("claim", _declared_class(classes))
    enriched = lookup(
        with_declared_class, _host_priors(non_empty, classes), ["host"]
    ).join(F.broadcast(_declaration_likelihoods(non_empty, classes)), "claim", "left")
    prior = _smooth_votes(
        _subtract_vectors("host_votes", "likelihood"), F.col("domain_prior")
    )
    joint = enriched.withColumn(
        "joint",
        _multiply_vectors(_multiply_vectors(prior, "likelihood"), "claim_likelihood"),
    )

    def predict_language(scores_col: str) -> Column:
        best = F.array_position(scores_col, F.array_max(scores_col)).cast("int")
        return F.when(has_text, F.element_at(F.lit(list(classes)), best)).otherwise(
            UNDETERMINED
        )

    confidence = F.when(
        has_text, F.array_max("joint") / _sum_elements("joint")
    ).otherwise(0.0)
    results = {
        "language": predict_language("joint"),
        "confidence": F.round(confidence, 6),
        "text_language": predict_language("likelihood"),
        "declared": F.col("declared"),
        "host": F.col("host"),
    }
    keep_cols = (
        F.col("row")[name].alias(name) for name in keep if name.lower() not in results
    )
    return joint.select(
        *keep_cols, *(value.alias(name) for name, value in results.items())
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    address: str,
    languages: Sequence[str] | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Keep rows in one of ``languages`` with at least ``min_confidence``, preserving all columns.

    ``address`` names the column holding the URL or source name. By default all of the model's
    languages are allowed; null and empty texts, noise and unknown languages are dropped.
    """
    keyed = with_row_key(docs).withColumn("host", markup.host_of(F.col("row")[address]))
    is_allowed = F.col("language").isin(
        *(model.languages if languages is None else languages)
    )

    def find_rejected_keys() -> DataFrame:
        predictions = identify_languages(
            keyed, model, address=F.col("row")[address], keep=ROW_KEY
        )
        rejected = predictions.where(
            ~is_allowed | (F.col("confidence") < min_confidence)
        )
        return rejected.select(*ROW_KEY, "host").distinct()

    return exclude_rows(
        keyed, materialize_with_cleanup(docs.sparkSession, find_rejected_keys)
    )


def _ngram_buckets(texts: pa.Array) -> Ragged:
    """Hash each byte 4-gram to a bucket, after lowercasing and collapsing word separators."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    text = Ragged.from_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    is_letter = (text.values >= 0x80) | (text.values - ord("a") < 26)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[text.offsets[:-1]] = True
    letters = text.holding(text.values * is_letter).where(keep_mask)
    starts = Ragged.ranges(
        letters.offsets[:-1], np.maximum(letters.sizes - _GRAM_BYTES + 1, 0)
    )
    hashes = byte_windows(letters.values, _GRAM_BYTES) * _GRAM_MULTIPLIER
    return starts.holding(
        (hashes.take(starts.values) >> (32 - _BUCKET_BITS)).astype(np.int64)
    )


def _host_priors(scored: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return each host's ``host_votes`` and a ``domain_prior`` estimated from all other hosts."""
    hosts = materialize(
        scored.groupBy("host")
        .agg(_sum_vectors("likelihood", classes).alias("host_votes"))
        .withColumn("domain", markup.domain_of(F.col("host")))
        .withColumn("suffix", markup.suffix_of(F.col("host")))
    )
    votes = _sum_vectors("host_votes", classes)
    domains = materialize(hosts.groupBy("domain").agg(votes.alias("domain_votes")))
    suffixes = materialize(hosts.groupBy("suffix").agg(votes.alias("suffix_votes")))
    corpus_prior = np.array(hosts.agg(votes).first()[0]) + 1.0
    corpus_prior /= corpus_prior.sum()

    prior = F.lit(corpus_prior.tolist())
    for index, language in enumerate(classes):
        tlds = [
            suffix
            for suffix, dominant in SUFFIX_LANGUAGES.items()
            if dominant == language
        ]
        if tlds:
            tld_prior = (
                1 - _UNSEEN_PSEUDOCOUNT
            ) * corpus_prior + _UNSEEN_PSEUDOCOUNT * np.eye(len(classes))[index]
            prior = F.when(
                F.col("suffix").isin(tlds), F.lit(tld_prior.tolist())
            ).otherwise(prior)
    prior = _smooth_votes(_subtract_vectors("suffix_votes", "domain_votes"), prior)
    prior = _smooth_votes(_subtract_vectors("domain_votes", "host_votes"), prior)
    joined = lookup(
        lookup(hosts, domains, ["domain"]), suffixes, ["suffix"], drawn_from=hosts
    )
    return materialize(joined.select("host", "host_votes", prior.alias("domain_prior")))


def _declaration_likelihoods(scored: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return P(declared class | true class), with a row per ``claim`` and one for undeclared."""
    size = len(classes)
    counts = _SMOOTHING * (
        _UNSEEN_PSEUDOCOUNT * np.eye(size) + (1 - _UNSEEN_PSEUDOCOUNT) / size
    )
    by_declaration = scored.where("declared IS NOT NULL").groupBy(
        _declared_class(classes)
    )
    for declared_index, votes in by_declaration.agg(
        _sum_vectors("likelihood", classes)
    ).collect():
        counts[declared_index] += votes
    likelihoods = [[1.0] * size, *(counts / counts.sum(axis=0)).tolist()]
    table = pa.table({"claim": list(range(-1, size)), "claim_likelihood": likelihoods})
    return scored.sparkSession.createDataFrame(table)


def _declared_class(classes: Sequence[str]) -> Column:
    """Return the declared class index: the last for an unknown language, or -1 if undeclared."""
    index = _position(classes, F.col("declared"))
    return F.coalesce(F.when(index < 0, len(classes) - 1).otherwise(index), F.lit(-1))


def _position(names: Sequence[str], name: Column) -> Column:
    return F.array_position(F.lit(list(names)).cast("array<string>"), name) - 1


def _sum_vectors(vector_col: str, classes: Sequence[str]) -> Column:
    """Build an aggregate expression that sums a vector column element-wise."""
    sums = (F.sum(F.col(vector_col)[index]) for index in range(len(classes)))
    return F.array(*(F.coalesce(total, F.lit(0.0)) for total in sums))


def _smooth_votes(votes: Column, prior: Column) -> Column:
    """Normalize the votes to probabilities after adding pseudocounts from ``prior``."""
    smoothed = F.zip_with(votes, prior, lambda vote, prob: vote + _SMOOTHING * prob)
    # Divide in the aggregate's finish function so the total is not recomputed for each class.
    return F.aggregate(
        votes,
        F.lit(_SMOOTHING),
        lambda acc, vote: acc + vote,
        lambda total: F.transform(smoothed, lambda vote: vote / total),
    )


def _subtract_vectors(left: str, right: str) -> Column:
    return F.zip_with(left, right, lambda a, b: F.greatest(a - b, F.lit(0.0)))


def _multiply_vectors(left: Column | str, right: str) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _sum_elements(vector_col: str) -> Column:
    return F.aggregate(vector_col, F.lit(0.0), lambda acc, x: acc + x)
