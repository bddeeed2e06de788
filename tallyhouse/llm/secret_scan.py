"""Secret detection using regexes for known formats and character-level Markov models for the rest.

One model is trained on random strings and one on ordinary words and identifiers. A long token is
flagged as a secret if it is much more likely under the first model than the second.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    arrow_udf,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    get,
    initcap,
    inline,
    lit,
    lower,
    pmod,
    position,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rtrim,
    sha1,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    TextBlock,
    block_slices,
    byte_class,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from tallyhouse.llm.corpus import DOC_KEY, select_keyed_texts, text_column
from tallyhouse.llm.findings import (
    FINDINGS_TYPE,
    Finding,
    to_findings_array,
    mask_findings,
    iter_matching_texts,
    drop_nested_findings,
)

# Characters used in hex, base64 and URL-safe keys.
ALPHABET = string.ascii_letters + string.digits + "+/_-"

_BASE32 = string.ascii_uppercase + "234567"
# Characters commonly repeated to form separators or placeholder values.
_FILLERS = "-_/+xXA0"
_TOKEN_BYTES = byte_class(ALPHABET.encode())
# State 0 represents both the start of a token and any character outside the alphabet.
_BYTE_TO_STATE = bytes(ALPHABET.find(chr(value)) + 1 for value in range(256))
_SMOOTHING = 10.0


class SecretPattern(NamedTuple):
    """A known secret format. The ``secret`` group needs at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?"
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        12,
    ),
    SecretPattern("access", r"(?P<secret>AKIA[A-Z0-9]+)", 18),
    SecretPattern("hex", r"(?P<secret>[0-9a-f]{16,})", 16),
)


class RandomnessModel(NamedTuple):
    """Log-likelihood ratios (random vs. ordinary text) for each character transition.

    A token is flagged if it has at least ``min_length`` characters and scores at least
    ``min_ratio`` nats per character.
    """

    log_ratios: np.ndarray
    min_length: int = 16
    min_ratio: float = 0.6

    def score(self, tokens: Sequence[bytes]) -> np.ndarray:
        """Return each token's mean log-likelihood ratio per character. Tokens must be non-empty."""
        sizes = np.array([len(token) for token in tokens], np.int64)
        states = np.frombuffer(b"".join(tokens).translate(_BYTE_TO_STATE), np.uint8)
        offsets = sizes_to_offsets(sizes)
        prev_states = np.roll(states, 1)
        prev_states[offsets[:-1]] = 0
        return (
            np.bincount(
                offsets_to_parent_indices(offsets), self.log_ratios[prev_states, states]
            )
            / sizes
        )


def build_training_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Build training rows (``sample``, ``is_random``) from at most ``max_documents`` texts.

    Documents are sampled by hash and stripped of ``SECRET_PATTERNS`` matches. Negative samples are
    their words, plus dates, filler runs and identifiers built from adjacent words in common naming
    styles. Positive samples are digests of the words in common key encodings.
    """
    texts = (
        select_keyed_texts(docs)
        .where(col("text") != "")
        .withColumn("rank", xxhash64(*DOC_KEY))
    )
    # Downsample first: a limit alone would send max_documents texts per partition to one task.
    sample_modulus = max(docs.count() // (2 * max_documents), 1)
    sampled = (
        texts.where(col("rank") % sample_modulus == 0)
        .orderBy("rank")
        .limit(max_documents)
    )
    secret_regex = "|".join(rule.pattern for rule in SECRET_PATTERNS).replace(
        "?P<secret>", ""
    )
    words = regexp_extract_all(
        regexp_replace("text", secret_regex, " "), lit("[A-Za-z]+"), 0
    )
    bigrams = sampled.repartition("rank").select(words.alias("a"))
    bigrams = bigrams.withColumn("b", F.slice("a", 2, F.size("a")))
    bigrams = bigrams.select(inline(arrays_zip("a", "b"))).dropna().distinct()

    a = lower("a")
    b = lower("b")
    digest = sha1(concat_ws(" ", "a", "b"))
    styles = array(
        concat(a, initcap(b)),
        concat(initcap(a), initcap(b)),
        concat_ws("_", a, b),
        upper(concat_ws("_", a, b)),
        concat_ws("-", a, b),
        concat_ws("/", a, b),
        concat(a, pmod(F.hash(a, b), 100).cast("string"), lit("_"), b),
        concat_ws("/", a, date_from_unix_date(pmod(F.hash(a, b), 25_000))),
        repeat(substring(lit(_FILLERS), pmod(F.hash(a, b), len(_FILLERS)) + 1, 1), 8),
    )
    base64 = rtrim(F.base64(unhex(digest)), lit("="))
    base62 = translate(base64, "+/", "")
    base32 = translate(base64, ALPHABET[:64], 2 * _BASE32)
    encodings = array(
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        upper(base62),
        lower(base62),
        base32,
        lower(base32),
    )
    identifier, key = (
        get(variants, pmod(F.hash(digest), F.size(variants)))
        for variants in (styles, encodings)
    )
    labelled = (col("a"), False), (identifier, False), (key, True)
    rows = (
        struct(sample.alias("sample"), lit(label).alias("is_random"))
        for sample, label in labelled
    )
    return bigrams.select(inline(array(*rows)))


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models to rows of ``sample`` and ``is_random``. Rows with a null are skipped.

    Transitions are counted in Spark, so only two small square matrices are collected to the driver.
    If either class has no samples, the model flags nothing.
    """
    characters = split("sample", "")
    states = transform(characters, lambda c: position(c, lit(ALPHABET)))
    sequences = samples.where(col("sample") != "").select(
        "is_random", states.alias("after")
    )
    transitions = sequences.withColumn("before", array_prepend("after", 0)).select(
        col("is_random").cast("int"), inline(arrays_zip("before", "after"))
    )
    counts = np.zeros((2, len(ALPHABET) + 1, len(ALPHABET) + 1))
    for label, prev_state, next_state, count in (
        transitions.dropna().groupBy(transitions.columns).count().collect()
    ):
        counts[label, prev_state, next_state] = count
    if not (counts[0].any() and counts[1].any()):
        return RandomnessModel(np.zeros_like(counts[0]))
    return RandomnessModel(
        _log_probabilities(counts[1]) - _log_probabilities(counts[0])
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Convert transition counts to log probabilities.

    Each row is smoothed towards the class's unigram distribution so no rare transition dominates.
    """
    unigram_probs = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
    transition_probs = (counts + _SMOOTHING * unigram_probs) / (
        counts.sum(axis=1, keepdims=True) + _SMOOTHING
    )
    return np.log(0.85 * transition_probs + 0.1 * unigram_probs + 0.05 / len(counts))


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Scan each full text for secrets and return ``doc_id`` with ``findings`` sorted by position.

    Each of the ``SECRET_PATTERNS`` yields its leftmost non-overlapping matches as base findings.
    The model adds tokens of kind ``random`` that no such match covers, and scores all findings from
    0 to 1. For equal starts, the longer comes first. A null or empty text has no findings. Returns
    one row per input row regardless of id and ignores other columns. Empty input gives empty
    output. Requires no shuffle.
    """

    @arrow_udf(FINDINGS_TYPE)
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return to_findings_array(_scan(texts, model))

    return docs.select("doc_id", find_secrets_udf(text_column()).alias("findings"))


def redact_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with placeholders such as ``<HEX>``.

    Null texts stay null. All rows and other columns are preserved.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return mask_findings(texts, _scan(texts, model))

    return docs.withColumn("text", redact_udf(text_column()))


def _scan(texts: pa.Array, model: RandomnessModel) -> list[list[Finding]]:
    findings_by_row = [
        findings
        for row_slice in block_slices(texts)
        for findings in _find_random_tokens(TextBlock.of(texts[row_slice]), model)
    ]
    for rule in SECRET_PATTERNS:
        pattern = re.compile(rule.pattern, re.ASCII)
        for row, text in iter_matching_texts(texts, rule.pattern):
            matches = [
                m for m in pattern.finditer(text) if len(m["secret"]) >= rule.min_length
            ]
            ratios = model.score([match["secret"].encode() for match in matches])
            findings_by_row[row] += (
                Finding(rule.kind, *match.span(), _sigmoid(ratio), True)
                for match, ratio in zip(matches, ratios)
            )
    return [drop_nested_findings(findings) for findings in findings_by_row]


def _find_random_tokens(
    block: TextBlock, model: RandomnessModel
) -> list[list[Finding]]:
    tokens = block.words(_TOKEN_BYTES)
    meets_min_length = tokens.ends - tokens.starts >= model.min_length
    starts = tokens.starts[meets_min_length]
    ends = tokens.ends[meets_min_length]
    ratios = model.score(
        [block.raw[s:e] for s, e in zip(starts.tolist(), ends.tolist())]
    )
    flagged = ratios >= model.min_ratio
    findings_by_row: list[list[Finding]] = [[] for _ in block.offsets[1:]]
    rows, positions = block.locate(starts[flagged])
    for row, start, size, ratio in zip(
        rows, positions, (ends - starts)[flagged], ratios[flagged]
    ):
        findings_by_row[row].append(
            Finding("random", start, start + size, _sigmoid(ratio), False)
        )
    return findings_by_row


def _sigmoid(log_ratio: float) -> float:
    return 1 / (1 + math.exp(-log_ratio))
