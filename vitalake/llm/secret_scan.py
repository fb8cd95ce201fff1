"""Secret detection using regex patterns and a randomness score, implemented with built-in Spark SQL functions.

The patterns match password, token and key assignments, cloud access keys and long hexadecimal strings. Secrets with
no known format are detected by two character-level Markov models, one for random strings and one for ordinary
identifiers: a long token is reported if it is much more likely under the random model.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    base64,
    broadcast,
    coalesce,
    col,
    concat,
    conv,
    elt,
    exists,
    explode,
    floor,
    from_json,
    get,
    initcap,
    inline,
    left,
    length,
    lit,
    log2,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sha1,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from vitalake.llm.tasks import sanitize_text

# Regex for each secret kind. An assigned value (group 2) needs at least ``_MIN_ASSIGNED_VALUE_LENGTH`` characters.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
_MIN_ASSIGNED_VALUE_LENGTH = 8

SECRET_KINDS = [*PATTERNS, "random"]

# Characters with their own Markov state. State 0 represents any other character and the start of a string.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_STATES = len(_ALPHABET) + 1
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio (random string vs. ordinary identifier) of each state transition."""

    log_ratios: list[float]


def train_randomness_model(
    samples: DataFrame, *, smoothing: float = 20.0
) -> RandomnessModel:
    """Train the model by counting the character transitions in each ``sample``, grouped by ``is_random``.

    Each state gets ``smoothing`` pseudo-counts, distributed by the class's character frequencies. Rows with a null are
    ignored and duplicate rows are all counted. Unless both classes have samples, every likelihood ratio is 1, so
    nothing is classified as random. At most two counts per state pair are collected to the driver.
    """
    labelled = samples.select("sample", col("is_random").cast("int")).dropna()
    transitions = labelled.select("is_random", explode(_steps("sample")).alias("step"))
    counts = np.zeros((2, _NUM_STATES, _NUM_STATES))
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random].flat[transition] = count
    char_counts = counts.sum(axis=1, keepdims=True) + 1
    smoothed = counts + smoothing * char_counts / char_counts.sum(axis=2, keepdims=True)
    ordinary_logp, random_logp = np.log(smoothed / smoothed.sum(axis=2, keepdims=True))
    return RandomnessModel(
        ((random_logp - ordinary_logp) * counts.any(axis=(1, 2)).all()).ravel().tolist()
    )


def generate_training_samples(docs: DataFrame, *, max_docs: int = 1_000) -> DataFrame:
    """Generate labelled samples for an unlabelled corpus from at most ``max_docs`` texts, sampled by hash.

    Ordinary samples are numbers and adjacent words joined in common identifier styles. Random samples are digests of
    the same words in common key encodings: base 64, base 36 and hexadecimal.
    """
    hashed = docs.select(
        xxhash64("text").alias("hash"), sanitize_text("text").alias("text")
    )
    sampled_hashes = hashed.select("hash").distinct().orderBy("hash").limit(max_docs)
    texts = hashed.join(broadcast(sampled_hashes), "hash", "semi").distinct()
    phrase_pattern = r"(?<!\S)([A-Za-z][a-z]{0,30} [a-z]{1,30}|[0-9][0-9-]{0,30})(?!\w)"
    phrases = texts.select(
        explode(regexp_extract_all("text", lit(phrase_pattern))).alias("phrase")
    ).distinct()

    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    words, digest = col("phrase"), sha1("phrase")
    identifiers = [
        join_words(words, "_"),
        join_words(words, "-"),
        join_words(words, "/"),
        join_words(initcap(words), ""),
        join_words(upper(words), "_"),
        concat(join_words(words, ""), pmod(F.hash(digest), lit(20)).cast("string")),
    ]
    keys = [
        left(base64(unhex(digest)), lit(26)),
        translate(left(base64(unhex(digest)), lit(26)), "+/", "-_"),
        conv(left(digest, lit(16)), 16, 36),
        left(digest, lit(20)),
    ]
    sample_structs = (
        struct(
            elt(pmod(F.hash(words), lit(len(styles))) + 1, *styles), lit(styles is keys)
        )
        for styles in (identifiers, keys)
    )
    return phrases.select(inline(array(*sample_structs))).toDF("sample", "is_random")


def randomness_score(token: Column | str, model: RandomnessModel) -> Column:
    """Return a token's log-likelihood ratio, which is positive if it is more likely random than an identifier."""
    # A JSON literal is sent to Spark in a single call, and the optimiser constant-folds it into an array.
    log_ratios = from_json(lit(str(model.log_ratios)), "array<double>")
    return aggregate(
        _steps(token), lit(0.0), lambda acc, transition: acc + log_ratios[transition]
    )


def find_secrets(
    text: Column | str,
    model: RandomnessModel,
    *,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
) -> Column:
    """Return a text's secrets as an array of (``start``, ``end``, ``kind``), by start and then ``SECRET_KINDS`` order.

    Offsets are 0-based code point positions, end exclusive. Each pattern yields its leftmost non-overlapping matches,
    but matches of different kinds may overlap. A token of at least ``min_length`` characters is ``random`` if its
    ``randomness_score`` is at least ``min_log_ratio``. Within a pattern match, this distinguishes a real secret from a
    placeholder.

    A null or empty text has no secrets. Long texts are scanned in full, in O(n log n) time for n matches. Each row's
    result is independent of other rows and columns.
    """
    conditions = {
        "assign": lambda match: length(regexp_extract(match, PATTERNS["assign"], 2))
        >= _MIN_ASSIGNED_VALUE_LENGTH,
        "random": lambda match: match.rlike("[A-Za-z]")
        & (randomness_score(match, model) >= min_log_ratio),
    }
    patterns = {
        **PATTERNS,
        "random": f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{min_length},}}",
    }

    def find_all_spans(sanitized: Column) -> Column:
        return sort_array(
            concat(
                *(
                    _find_match_spans(
                        sanitized, kind, patterns[kind], conditions.get(kind)
                    )
                    for kind in SECRET_KINDS
                )
            )
        )

    return transform(
        _evaluate_once(sanitize_text(text), find_all_spans),
        lambda span: span.dropFields("place"),
    )


def _evaluate_once(value: Column, build_expr: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``build_expr``. Spark would otherwise recompute it inside every lambda."""
    return transform(array(value), lambda bound: build_expr(bound))[0]


def _prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums in log n passes, doubling the offset on each pass."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        offset = F.pow(lit(2), exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    return _evaluate_once(
        values,
        lambda arr: aggregate(
            sequence(lit(0), floor(log2(size(arr) + 1))), arr, scan_step
        ),
    )


def _steps(token: Column | str) -> Column:
    """Return, for each character, the flat index of the transition from the previous state to its state."""
    states = transform(
        regexp_extract_all(token, lit("(?s)."), 0),
        lambda c: position(c, lit(_ALPHABET)),
    )
    return _evaluate_once(
        states,
        lambda arr: transform(
            arr,
            lambda state, i: coalesce(get(arr, i - 1), lit(0)) * _NUM_STATES + state,
        ),
    )


def _find_match_spans(
    text: Column, kind: str, pattern: str, condition: Callable[[Column], Column] | None
) -> Column:
    """Return the spans of matches that satisfy ``condition``. End offsets are prefix sums of gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + match["length"])
        )
        spans = zip_with(
            matches,
            ends,
            lambda m, end: when(m["holds"], build_span(end - m["length"], end)),
        )
        return when(
            exists(matches, lambda match: match["holds"]), array_compact(spans)
        ).otherwise(array())

    def build_span(start: Column, end: Column) -> Column:
        kind_order = lit(SECRET_KINDS.index(kind)).alias("place")
        return struct(
            start.alias("start"), kind_order, end.alias("end"), lit(kind).alias("kind")
        )

    def evaluate_match(match: Column) -> Column:
        is_valid = condition(match) if condition else lit(True)
        return struct(length(match).alias("length"), is_valid.alias("holds"))

    return _evaluate_once(
        transform(regexp_extract_all(text, lit(pattern), 0), evaluate_match),
        locate_matches,
    )
