"""Detect credentials in text using only built-in Spark functions.

Three regexes match well-known secret formats. To catch the rest, every long token is scored by two character-level
Markov models, one for random strings and one for ordinary identifiers, and is reported if the log-likelihood ratio
favours the first. Training is a single aggregation of character bigrams; scanning is a column expression with no
shuffle.
"""

import json
import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetake.llm.blocks import text_column
from gatetake.llm.expressions import let, prefix_sums


@dataclass(frozen=True)
class Pattern:
    """Detection rule for one kind of secret.

    Matches are leftmost and non-overlapping. The secret is capture group `group`, which must end the match and have
    at least `min_length` characters.
    """

    kind: str
    regex: str
    min_length: int
    group: int = 0


BASE_PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{16,}", 20),
    Pattern("hex", r"[0-9a-f]{24,}", 24),
)
RANDOM_PATTERN = Pattern("random", r"[A-Za-z0-9+/_-]{16,}", 16)
KINDS = [pattern.kind for pattern in (*BASE_PATTERNS, RANDOM_PATTERN)]

_CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/_-")
_ALPHABET = "".join(_CHARACTER_CLASSES)
_CLASS_OF = {
    char: char_class for char_class in _CHARACTER_CLASSES for char in char_class
}

# Minimum weight of the character-class estimate in a transition probability. This smoothing keeps a bigram missing
# from the training samples, such as one from another language, from counting as proof of randomness.
_CLASS_SHARE = 0.3


def _log_probabilities(bigram_counts: Counter) -> list[float]:
    """Return the smoothed transition log-probability of every character bigram, in `_ALPHABET` order."""
    char_counts = Counter()
    class_bigram_counts = Counter()
    class_counts = Counter()
    for (first, second), count in bigram_counts.items():
        char_counts[first] += count
        class_bigram_counts[_CLASS_OF[first], _CLASS_OF[second]] += count
        class_counts[_CLASS_OF[first]] += count

    def estimate_probability(first: str, second: str) -> float:
        source = _CLASS_OF[first]
        target = _CLASS_OF[second]
        class_prob = (
            (class_bigram_counts[source, target] + 1)
            / (class_counts[source] + len(_CHARACTER_CLASSES))
            / len(target)
        )
        char_prob = (bigram_counts[first, second] + len(_ALPHABET) * class_prob) / (
            char_counts[first] + len(_ALPHABET)
        )
        return _CLASS_SHARE * class_prob + (1 - _CLASS_SHARE) * char_prob

    return [
        math.log(estimate_probability(first, second))
        for first in _ALPHABET
        for second in _ALPHABET
    ]


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio, in nats, of each character bigram in random strings versus identifiers."""

    weights: list[float]

    @classmethod
    def train(cls, samples: DataFrame, max_weight: float = 3.0) -> "RandomnessModel":
        """Fit both Markov models on all (`sample`, `is_random`) rows, clipping bigram weights to +/- `max_weight`.

        Rows containing a null and bigrams with a character outside the token alphabet are ignored. Unless both
        labels are present, the model detects nothing.
        """
        bigrams = F.regexp_extract_all("sample", F.lit("(?=([A-Za-z0-9+/_-]{2}))"), 1)
        labelled = samples.filter("is_random IS NOT NULL").select(
            "is_random", F.explode(bigrams).alias("pair")
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, bigram, count in (
            labelled.groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random][tuple(bigram)] = count
        if not all(counts.values()):
            return cls([0.0] * len(_ALPHABET) ** 2)
        ratios = (
            a - b
            for a, b in zip(
                _log_probabilities(counts[True]), _log_probabilities(counts[False])
            )
        )
        return cls(
            [round(max(-max_weight, min(ratio, max_weight)), 2) for ratio in ratios]
        )

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token made of letters, digits and `+/_-`."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")

        def add_bigram_weight(acc: Column, index: Column) -> Column:
            weight = F.get(weights, acc["previous"] * len(_ALPHABET) + index)
            return F.struct(
                index.alias("previous"),
                (acc["total"] + F.coalesce(weight, F.lit(0.0))).alias("total"),
            )

        char_indices = F.transform(
            F.split(token, ""), lambda char: F.position(char, F.lit(_ALPHABET)) - 1
        )
        initial = F.struct(
            F.lit(None).cast("int").alias("previous"), F.lit(0.0).alias("total")
        )
        return F.aggregate(
            char_indices, initial, add_bigram_weight, lambda acc: acc["total"]
        )


def _generate_identifier(words: Column) -> Column:
    """Join words into an identifier using a common naming convention, sometimes with a numeric suffix."""
    words_hash = F.xxhash64(words)
    capitalised = F.transform(words, lambda word: F.initcap(word))
    variants = F.array(
        F.array_join(words, ""),
        F.array_join(capitalised, ""),
        F.concat(F.lower(words[0]), F.array_join(F.slice(capitalised, 2, 2), "")),
        *(F.array_join(words, separator) for separator in "_-/"),
        *(F.upper(F.array_join(words, separator)) for separator in ("", "_")),
    )
    number = F.pmod(F.xxhash64(words_hash), F.lit(10**12)).cast("string")
    suffixes = F.array(
        *(F.concat(F.lit(separator), number) for separator in ("", "_", "-", "/"))
    )
    suffix = F.get(suffixes, F.pmod(F.hash(words_hash), F.lit(16)))
    return F.concat_ws(
        "", F.get(variants, F.pmod(F.hash(words), F.size(variants))), suffix
    )


def generate_training_samples(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Generate (`sample`, `is_random`) training rows from up to `max_documents` unlabelled documents sampled by hash.

    Identifiers are built from the documents' words, excluding base pattern matches. Random strings are document
    digests in encodings commonly used for keys.
    """
    sampled_ids = (
        docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    texts = (
        docs.select("doc_id", text_column())
        .join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .select("text")
    )
    texts = texts.filter("text IS NOT NULL").distinct()

    redacted = F.regexp_replace(
        "text", "|".join(f"(?:{pattern.regex})" for pattern in BASE_PATTERNS), " "
    )
    phrases = F.regexp_extract_all(
        redacted, F.lit("[A-Za-z]++[^A-Za-z]*+[A-Za-z]*+[^A-Za-z]*+[A-Za-z]*+"), 0
    )
    words = texts.select(F.explode(phrases)).select(
        F.split("col", "[^A-Za-z]+").alias("words")
    )
    identifiers = words.select(
        _generate_identifier(F.col("words")).alias("sample"),
        F.lit(False).alias("is_random"),
    )

    digest = F.sha2("text", 384)
    encoded = F.base64(F.unhex(digest))
    url_safe = F.translate(encoded, "+/", "-_")
    alphanumeric = F.translate(encoded, "+/", "")
    keys = [
        encoded,
        url_safe,
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
        F.left(digest, F.lit(40)),
    ]
    return identifiers.union(texts.select(F.explode(F.array(*keys)), F.lit(True)))


def _find_pattern_spans(
    text: Column,
    pattern: Pattern,
    predicate: Callable[[Column], Column] | None = None,
    whole_matches: bool = False,
) -> Column:
    """Return (`start`, `rank`, `end`) for a pattern's secrets. Offsets are prefix sums of gap and match lengths."""

    def get_length_if_valid(match: Column) -> Column:
        secret = (
            F.regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        meets_min_length = F.length(secret) >= pattern.min_length
        return F.when(
            meets_min_length & predicate(secret) if predicate else meets_min_length,
            F.length(match if whole_matches else secret),
        )

    def build_span(end: Column, length: Column) -> Column:
        rank = F.lit(KINDS.index(pattern.kind)).alias("rank")
        return F.when(
            length.isNotNull(),
            F.struct((end - length).alias("start"), rank, end.alias("end")),
        )

    def locate_matches(matches: Column, lengths: Column) -> Column:
        deltas = F.zip_with(
            F.split(text, pattern.regex),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        spans = F.array_compact(F.zip_with(prefix_sums(deltas), lengths, build_span))
        return F.when(
            F.exists(lengths, lambda length: length.isNotNull()), spans
        ).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(pattern.regex), 0),
        lambda matches: let(
            F.transform(matches, get_length_if_valid),
            lambda lengths: locate_matches(matches, lengths),
        ),
    )


def secret_spans(
    text: Column,
    model: RandomnessModel,
    min_log_ratio: float = 8.0,
    whole_matches: bool = False,
) -> Column:
    """Return an array of (`kind`, `start`, `end`) spans, sorted by start and then by `KINDS` order.

    Offsets are in code points and `end` is exclusive. A token scoring at least `min_log_ratio` adds a `random` span.
    Each kind is detected independently, so spans may overlap; a pattern match that is also `random` is unlikely to
    be a placeholder. Null and empty texts have no spans. An assignment's span covers its value, or with
    `whole_matches` runs from the keyword to the end of the value.
    """

    def resolve_kind(span: Column) -> Column:
        kind = F.get(F.lit(KINDS), span["rank"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    text = F.coalesce(text, F.lit(""))
    random_spans = _find_pattern_spans(
        text, RANDOM_PATTERN, lambda token: model.log_ratio(token) >= min_log_ratio
    )
    base_spans = (
        _find_pattern_spans(text, pattern, whole_matches=whole_matches)
        for pattern in BASE_PATTERNS
    )
    return F.transform(F.sort_array(F.concat(*base_spans, random_spans)), resolve_kind)


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = 8.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Scan each text in full with `secret_spans`, returning `doc_id` and `spans`.

    Null and duplicate ids are passed through, other columns are ignored, and empty input returns an empty DataFrame.
    """
    spans = secret_spans(
        F.col("text").cast("string"), model, min_log_ratio, whole_matches
    )
    return docs.select("doc_id", spans.alias("spans"))
