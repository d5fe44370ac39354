"""Credential detection and redaction using only built-in Spark functions.

Regex patterns detect secrets with a known prefix or format. Other long runs of key-like characters are scored by the
likelihood ratio of two character-level Markov models, one for random strings and one for ordinary identifiers:
`kT9xQ2mVb7LpZ4wR8nYc` is reported, `DefaultConnectionFactory` is not.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    arrays_zip,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    from_json,
    get,
    greatest,
    instr,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallyhouse.functions.columns import evaluate_once
from tallyhouse.llm.support.execution import sanitize_text


class SecretPattern(NamedTuple):
    """A regex that detects one kind of secret.

    In each leftmost non-overlapping match, capture group `group` is a secret if it has at least `shortest`
    characters. The group must end where the match ends.
    """

    kind: str
    regex: str
    group: int = 0
    shortest: int = 0


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
CANDIDATE = SecretPattern("random", "[A-Za-z0-9+/_-]{20,}={0,2}")

ALPHABET = string.ascii_letters + string.digits + "+/_-="
PLACEHOLDER = "[REDACTED]"

# State 0 is the start of a string, or a character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1

# Clip each transition's log-likelihood ratio to this many bits, however rare it was in the training samples.
_MAX_BITS = 4.0


class RandomnessModel(NamedTuple):
    """Log2 likelihood ratios (random strings over ordinary identifiers) for each state transition.

    A string is classified as random if its transitions average at least `threshold` bits per character.
    """

    bits: tuple[float, ...]
    threshold: float = 0.75

    def log_ratio(self, value: Column) -> Column:
        """Return the log-likelihood ratio of a string, in bits."""
        table = from_json(lit(json.dumps(self.bits)), "array<double>")
        return aggregate(
            _extract_transitions(value),
            lit(0.0),
            lambda acc, transition: acc + table[transition],
        )

    def is_random(self, value: Column) -> Column:
        """Return whether a string is classified as random."""
        return self.log_ratio(value) >= self.threshold * length(value)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models to `samples` (value, is_secret), with additive smoothing of 0.5 per transition.

    All samples are counted, and only the two transition count tables are collected to the driver. Rows containing
    nulls are ignored. With no usable samples, the model classifies nothing as random.
    """
    transitions_df = samples.select(
        "is_secret", explode(_extract_transitions(col("value"))).alias("transition")
    ).dropna()
    counts, totals = Counter(), Counter()
    for is_secret, transition, count in (
        transitions_df.groupBy("is_secret", "transition").count().collect()
    ):
        counts[is_secret, transition] = count
        totals[is_secret, transition // _NUM_STATES] += count

    def probability(is_secret: bool, transition: int) -> float:
        return (counts[is_secret, transition] + 0.5) / (
            totals[is_secret, transition // _NUM_STATES] + 0.5 * _NUM_STATES
        )

    log_ratios = (
        math.log2(probability(True, i) / probability(False, i))
        for i in range(_NUM_STATES**2)
    )
    return RandomnessModel(
        tuple(round(max(-_MAX_BITS, min(bits, _MAX_BITS)), 2) for bits in log_ratios)
    )


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    name: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace column `name` with the spans (kind, start, end) of the secrets in each row's full `text`.

    Offsets are zero-based code point positions with exclusive ends. Spans of different kinds may overlap. They are
    sorted by start, then in `PATTERNS` order, with model detections last. Null or empty text has no spans. Rows,
    including duplicates, are scanned independently and without a shuffle.

    By default a span covers only the secret value. With `whole_matches` it also covers the prefix, such as `token = `.
    """
    return docs.withColumn(
        name,
        evaluate_once(
            sanitize_text("text"),
            lambda text: _find_secret_spans(text, model, whole_matches),
        ),
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each span `scan_secrets` finds in `text` with `placeholder`. Null and secret-free texts are unchanged."""

    def redact(text: Column) -> Column:
        def replace_spans(spans: Column) -> Column:
            return when(size(spans) > 0, _redact_spans(text, spans, placeholder))

        return evaluate_once(_find_secret_spans(text, model), replace_spans)

    return docs.withColumn(
        "text", coalesce(evaluate_once(sanitize_text("text"), redact), "text")
    )


def _extract_transitions(value: Column) -> Column:
    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    return evaluate_once(
        transform(split(value, ""), lambda char: instr(lit(ALPHABET), char)),
        encode_transitions,
    )


def _find_secret_spans(
    text: Column, model: RandomnessModel, whole_matches: bool = False
) -> Column:
    def find_pattern_spans(pattern: SecretPattern, rank: int) -> Column:
        def is_secret(match: Column) -> Column:
            secret = match["secret"]
            return (
                model.is_random(secret)
                if pattern is CANDIDATE
                else length(secret) >= pattern.shortest
            )

        def to_sortable_span(match: Column) -> Column:
            start = (
                match["end"] - length(match["whole" if whole_matches else "secret"])
            ).alias("start")
            span = struct(
                lit(pattern.kind).alias("kind"), start, match["end"].alias("end")
            )
            return struct(start, lit(rank).alias("rank"), span.alias("span"))

        return transform(
            F.filter(_find_matches(text, pattern), is_secret), to_sortable_span
        )

    spans_by_pattern = (
        find_pattern_spans(pattern, rank)
        for rank, pattern in enumerate((*PATTERNS, CANDIDATE))
    )
    return sort_array(concat(*spans_by_pattern))["span"]


def _find_matches(text: Column, pattern: SecretPattern) -> Column:
    """Return a (whole, secret, end) struct for each match.

    Spark does not return match offsets, so they are computed as a cumulative sum of gap and match lengths.
    """

    def extract(group: int) -> Column:
        return regexp_extract_all(text, lit(pattern.regex), group)

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.regex), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)), add
        )
        secrets = extract(pattern.group) if pattern.group else matches
        match_structs = arrays_zip(matches, secrets, ends).cast(
            "array<struct<whole: string, secret: string, end: int>>"
        )
        return when(size(matches) > 0, match_structs).otherwise(F.array())

    return evaluate_once(extract(0), add_offsets)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers.

    Doubles the stride on each pass (Hillis-Steele scan), since appending one element at a time would be quadratic.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(sequence(lit(0), length(F.bin(size(array)))), array, scan_step)

    return evaluate_once(values, scan)


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the text between spans with `placeholder`.

    Slices UTF-32 bytes because they allow constant-time indexing, whereas a string must be scanned from the start.
    """

    def join_gaps(inputs: Column) -> Column:
        def extract_gap(span_start: Column, i: Column) -> Column:
            gap_start = coalesce(get(inputs["covered"], i - 1), lit(0))
            gap_bytes = substring(
                inputs["wide"], 4 * gap_start + 1, 4 * (span_start - gap_start)
            )
            bytes_with_bom = concat(
                lit("\N{BYTE ORDER MARK}".encode("utf-32-be")), gap_bytes
            )
            return when(span_start >= gap_start, decode(bytes_with_bom, "UTF-32"))

        return array_join(
            transform(array_append(spans["start"], length(text)), extract_gap),
            placeholder,
        )

    running_max_ends = _prefix_scan(spans["end"], greatest).alias("covered")
    return evaluate_once(
        struct(encode(text, "UTF-32").alias("wide"), running_max_ends), join_gaps
    )
