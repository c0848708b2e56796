"""Detect and mask secrets, such as keys and passwords, using only Spark SQL functions.

Three regexes match the common formats. Any other long token is flagged if it is much more likely
under a character-level Markov model of random strings than under one of ordinary identifiers.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    col,
    concat,
    concat_ws,
    date_add,
    exists,
    explode,
    greatest,
    initcap,
    isnotnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from starmart.llm.examples import bounded_sample
from starmart.llm.expressions import (
    split_characters,
    let,
    build_number_lookup,
    array_cumulative_sum,
)
from starmart.llm.texts import text_or_empty

SECRET_KINDS = ("assign", "access", "hex", "random")

_SECRET_KEY_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
_SECRET_VALUE_PATTERN = "[A-Za-z0-9+/_.=-]+"
_MIN_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"
_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}={0,2}"

# The Markov states are the characters from `+` to `z`, which cover every valid token character.
_FIRST_STATE = ord("+")
_STATES = ord("z") - ord("+") + 1
_PRIOR_COUNT = 0.5

# Characters commonly repeated in placeholders and separator lines.
_FILLERS = "0_-/=+xXAf"
# Common words in source code identifiers.
_NAME_PARTS = """
account action active adapter address after application array async attribute before block buffer
builder cache callback change channel check class client column command common component config
connection content context controller count create current customer data database default delete
directory display document element engine error event exception factory field file filter format
function get group handler header helper http image index input instance interface item json key
layout length level library line list listener load local manager max message method min model
module name network next node number object offset option order output package page parse path
position process product property provider public query queue read record request resource
response result schema search select server service session set size source start state status
stream string system table target task test text thread time type update user util value version
view window worker write
"""


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio (random vs. ordinary strings) for each character transition."""

    step_ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio; positive means more likely random than ordinary."""
        lookup = build_number_lookup(self.step_ratios)
        return aggregate(
            _encode_transitions(token), lit(0.0), lambda acc, x: acc + lookup(x)
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model from transition counts in samples with `text` and boolean `is_random` columns.

    Rows with a null text or label are skipped. With no samples, no token scores as random.
    """
    transitions = samples.select(
        "is_random", explode(_encode_transitions(col("text"))).alias("step")
    ).dropna()
    counts = {
        (row[0], row[1]): row[2]
        for row in transitions.groupBy(*transitions.columns).count().collect()
    }

    def compute_log_probs(is_random: bool) -> list[float]:
        smoothed_counts = [
            counts.get((is_random, i), 0) + _PRIOR_COUNT for i in range(_STATES**2)
        ]
        totals = [
            sum(smoothed_counts[state * _STATES :][:_STATES])
            for state in range(_STATES)
        ]
        return [
            log(count / totals[i // _STATES]) for i, count in enumerate(smoothed_counts)
        ]

    return RandomnessModel(
        tuple(a - b for a, b in zip(compute_log_probs(True), compute_log_probs(False)))
    )


def build_seed_samples(
    docs: DataFrame, samples_per_style: int = 2_000, max_texts: int = 1_000
) -> DataFrame:
    """Generate labelled samples so that the model can be trained without real secrets.

    Random samples are digests in common encodings. Ordinary samples are identifiers in common
    naming styles, plus long words from up to `max_texts` documents to cover the corpus languages.
    """
    digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    random_strings = [digest, upper(digest), base64, translate(base64, "+/=", "-_")]
    random_strings += [upper(alphanumeric), lower(alphanumeric)]

    vocabulary = split(lit(_NAME_PARTS.strip()), r"\s")
    word_indices = (
        pmod(F.hash("id", lit(part)), size(vocabulary)) for part in range(4)
    )
    parts = [vocabulary[index] for index in word_indices]
    capitalised = [initcap(part) for part in parts]
    date_str = date_add(lit("2015-01-01"), col("id").cast("int")).cast("string")
    identifiers = [concat_ws(separator, *parts) for separator in ("", "_", "-", "/")]
    identifiers += [
        upper(identifiers[1]),
        concat(*capitalised),
        concat(parts[0], *capitalised[1:]),
    ]
    identifiers += [
        concat_ws("-", parts[0], date_str),
        concat_ws("_", parts[1], "id", capitalised[2]),
    ]
    filler = substring(lit(_FILLERS), (col("id") % len(_FILLERS) + 1).cast("int"), 1)
    identifiers += [concat(parts[3], repeat(filler, 12))]

    def label_samples(df: DataFrame, texts: list[Column], is_random: bool) -> DataFrame:
        samples = df.select(explode(array(*texts)).alias("text"))
        return samples.withColumn("is_random", lit(is_random))

    ids_df = docs.sparkSession.range(samples_per_style)
    texts = bounded_sample(docs.select(text_or_empty("text").alias("text")), max_texts)
    long_words = regexp_extract_all("text", lit("[A-Za-z][a-z]{8,}"), 0)
    words_df = texts.select(explode(long_words).alias("word")).distinct()
    return (
        label_samples(ids_df, random_strings, True)
        .union(label_samples(ids_df, identifiers, False))
        .union(label_samples(words_df, [col("word"), upper("word")], False))
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = 12.0,
    text_col: str = "text",
) -> DataFrame:
    """Add a `secrets` array of (`kind`, `start`, `end`) spans, in code points with `end` exclusive.

    The kinds are `assign` (a password, secret, token or API key set to 12 or more characters),
    `access` (a cloud access key ID), `hex` (16 or more hex digits) and `random` (a token of 16
    or more characters scoring at least `min_log_ratio`). Spans of different kinds may overlap.
    They are sorted by `start`, with ties broken by kind in the order above.

    Null or empty text yields an empty array. Rows are scanned independently and without
    truncation, so duplicate rows get identical results and empty input gives empty output. Other
    columns are unchanged, including nulls. An existing `secrets` column is overwritten.
    """

    def find_all_spans(text: Column) -> Column:
        rules = enumerate(_build_rules(model, min_log_ratio))
        return sort_array(
            concat(*(_find_spans(text, rule, rank) for rank, rule in rules))
        )

    def label_span(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["rank"]].alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    return docs.withColumn(
        "secrets", transform(let(text_or_empty(text_col), find_all_spans), label_span)
    )


def mask_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = 12.0,
    mask: str = "[SECRET]",
    text_col: str = "text",
) -> DataFrame:
    """Replace secrets with `mask`, applying the `find_secrets` rules one at a time.

    Assignments keep their key name. All rows, null texts and other columns are preserved.
    """
    masked = make_valid_utf8(text_col)
    assignment_rule, *pattern_rules, token_rule = _build_rules(model, min_log_ratio)
    # Mask whole tokens before applying patterns that might match only part of a token.
    for rule in (assignment_rule, token_rule, *pattern_rules):
        masked = _mask_matches(masked, rule, mask)
    return docs.withColumn(text_col, masked)


class _SecretRule(NamedTuple):
    """Flags matches of `pattern` that satisfy `accepts`. The `harmless` prefix is left unmasked."""

    pattern: str
    accepts: Callable[[Column], Column] = isnotnull
    harmless: str = ""


def _build_rules(model: RandomnessModel, min_log_ratio: float) -> list[_SecretRule]:
    def has_long_value(match: Column) -> Column:
        return (
            length(match) - length(regexp_extract(match, _SECRET_KEY_PATTERN, 0))
            >= _MIN_VALUE_LENGTH
        )

    return [
        _SecretRule(
            _SECRET_KEY_PATTERN + _SECRET_VALUE_PATTERN,
            has_long_value,
            _SECRET_KEY_PATTERN,
        ),
        _SecretRule(_ACCESS_KEY_PATTERN),
        _SecretRule(_HEX_PATTERN),
        _SecretRule(
            _TOKEN_PATTERN, lambda match: model.log_ratio(match) >= min_log_ratio
        ),
    ]


def _find_spans(text: Column, rule: _SecretRule, rank: int) -> Column:
    """Compute spans from cumulative gap and match lengths, as Spark returns no match offsets."""

    def build_span(match: Column, end: Column) -> Column:
        start = (end - length(match)).alias("start")
        span = struct(start, lit(rank).alias("rank"), end.alias("end"))
        return when(rule.accepts(match), span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = array_compact(
            zip_with(matches, array_cumulative_sum(segment_lengths), build_span)
        )
        return when(exists(matches, rule.accepts), spans).otherwise(array())

    return let(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _mask_matches(text: Column, rule: _SecretRule, mask: str) -> Column:
    def mask_segment(gap: Column, match: Column) -> Column:
        replacement = concat(regexp_extract(match, rule.harmless, 0), lit(mask))
        return concat_ws(
            "", gap, when(rule.accepts(match), replacement).otherwise(match)
        )

    def mask_text(value: Column) -> Column:
        matches = regexp_extract_all(value, lit(rule.pattern), 0)
        masked = array_join(
            zip_with(split(value, rule.pattern), matches, mask_segment), ""
        )
        return when(exists(matches, rule.accepts), masked).otherwise(value)

    return let(text, mask_text)


def _encode_transitions(token: Column) -> Column:
    """Encode adjacent character pairs as transition IDs, skipping characters outside `+` to `z`."""

    def encode_pairs(states: Column) -> Column:
        count = greatest(size(states) - 1, lit(0))
        from_states = F.slice(states, 1, count)
        to_states = F.slice(states, 2, count)
        return zip_with(from_states, to_states, lambda a, b: a * _STATES + b)

    valid_chars = split_characters(regexp_replace(token, "[^+-z]", ""))
    return let(
        transform(valid_chars, lambda char: F.ascii(char) - _FIRST_STATE), encode_pairs
    )
