"""Detect license notices with an exact set-similarity join between text blocks and templates.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each text is split
into blocks with 50% overlap, so a notice falls entirely within one block regardless of line
wrapping. A block's tokens are the unigrams and bigrams that start in it; the bigrams prevent false
positives from scattered words. A block matches a template if it contains at least a `threshold`
fraction of the template's distinct tokens.

Tokens are ordered by the number of blocks they occur in, rarest first. A candidate must share one
of the template's first few tokens (prefix filter), have enough in-vocabulary tokens (length
filter), and have enough tokens left after the shared one (positional filter). Candidates are then
verified by exact overlap, so no match is missed. Texts are read once and never shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import (
    Columns,
    distinct_pairs,
    lists_by_row,
    map_slices,
    find_run_starts,
)
from tieout.llm.documents import ROW_KEY, doc_id, text_hash, sanitize_text
from tieout.llm.license_notices import BASE_PHRASES, NOTICES
from tieout.llm.words import Words
from tieout.operators.joins import join_null_safe
from tieout.sources.scratch import materialize

_SCAN_SCHEMA = """
    doc_id long, text_hash long, n_words long,
    places array<struct<word: long, label: string>>,
    blocks array<struct<start: long, tokens: array<int>>>
"""
_PREFIXES_SCHEMA = (
    "token int, template int, label string, wanted array<int>, needed int"
)


@dataclass(frozen=True)
class LicenseCatalog:
    """License `templates` and exact `phrases` to match, given as (label, text) pairs.

    The catalog is sent to every task. Blocks start every `stride` words and span twice that many.
    """

    templates: Sequence[tuple[str, str]] = NOTICES
    phrases: Sequence[tuple[str, str]] = BASE_PHRASES
    threshold: float = 0.9

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if not self.templates or not all(
            _split_words(text) for _, text in self._entries
        ):
            raise ValueError(
                "a catalog needs a template, and a word in every template and phrase"
            )

    @property
    def _entries(self) -> list[tuple[str, str]]:
        return [*self.templates, *self.phrases]

    @cached_property
    def vocabulary(self) -> dict[bytes, int]:
        """Token id for each word in the catalog. Other words can't contribute to an overlap."""
        words = {word for _, text in self._entries for word in _split_words(text)}
        return {word: token for token, word in enumerate(sorted(words))}

    @cached_property
    def pairs(self) -> dict[tuple[int, int], int]:
        """Token id for each bigram in the templates, numbered after the word tokens."""
        bigrams = {
            pair
            for _, text in self.templates
            for pair in pairwise(self.word_tokens(text))
        }
        return {
            pair: token
            for token, pair in enumerate(sorted(bigrams), len(self.vocabulary))
        }

    @cached_property
    def stride(self) -> int:
        return max(len(_split_words(text)) for _, text in self.templates)

    def word_tokens(self, text: str) -> list[int]:
        return [self.vocabulary[word] for word in _split_words(text)]

    def tokens(self, template: str) -> set[int]:
        unigrams = self.word_tokens(template)
        return {*unigrams, *map(self.pairs.get, pairwise(unigrams))}


def scan_licenses(docs: DataFrame, catalog: LicenseCatalog | None = None) -> DataFrame:
    """Detect the licenses mentioned in each row of `docs`.

    Returns `doc_id`, `n_words` and:

    - `n_base`, `base_labels`: the number of exact phrase matches and their labels.
    - `first_word`, `last_word`: zero-based offsets of the first and last phrase match, or null.
    - `labels`: labels from both phrase and template matches.
    - `score`: the maximum containment (1 for a phrase match, 0 if nothing matches).
    - `matches`: word blocks that match a template (`start`, `end`, `label`, `containment`).

    Labels are sorted and comma-separated. Null or empty text has no words and no labels, and long
    text is not truncated. Duplicate rows and rows with a null id each produce an output row. Tied
    templates are all listed. Empty input returns an empty result.
    """
    catalog = catalog or LicenseCatalog()
    texts = docs.select(doc_id(), text_hash(), sanitize_text())
    scanned = materialize(
        map_slices(texts, lambda batch: _read(batch, catalog), _SCAN_SCHEMA)
    )
    blocks = scanned.select(*ROW_KEY, "n_words", F.inline("blocks"))
    end = F.least(F.col("start") + 2 * catalog.stride, "n_words").alias("end")
    template_matches = (
        _similarity_join(blocks, catalog)
        .groupBy(ROW_KEY)
        .agg(
            F.collect_set(F.struct("start", end, "label", "containment")).alias("found")
        )
    )
    matches = F.sort_array(F.coalesce("found", F.array()))
    return join_null_safe(scanned, template_matches, ROW_KEY, "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        _format_labels(F.col("places.label")).alias("base_labels"),
        _format_labels(F.concat("places.label", matches["label"])).alias("labels"),
        F.greatest(F.array_max("found.containment"), F.sign(F.size("places"))).alias(
            "score"
        ),
        matches.alias("matches"),
    )


def _similarity_join(blocks: DataFrame, catalog: LicenseCatalog) -> DataFrame:
    """Join each block to every template it matches, adding `label` and `containment`."""
    ranks = _rank_by_frequency(blocks, len(catalog.vocabulary) + len(catalog.pairs))
    prefixes = []
    for template_id, (label, text) in enumerate(catalog.templates):
        template_tokens = sorted({ranks[token] for token in catalog.tokens(text)})
        min_overlap = max(
            math.ceil(round(catalog.threshold * len(template_tokens), 9)), 1
        )
        prefix = template_tokens[: len(template_tokens) - min_overlap + 1]
        prefixes += [
            (token, template_id, label, template_tokens, min_overlap)
            for token in prefix
        ]
    prefix_index = blocks.sparkSession.createDataFrame(prefixes, _PREFIXES_SCHEMA)

    rank_lookup = F.lit(np.array(ranks, np.int32))
    n_tokens = F.size("tokens")
    overlap = F.array_intersect("wanted", "tokens")
    candidates = (
        blocks.filter(n_tokens >= min(min_overlap for *_, min_overlap in prefixes))
        .withColumn(
            "tokens",
            F.sort_array(F.transform("tokens", lambda token: rank_lookup[token])),
        )
        .select("*", F.posexplode("tokens").alias("position", "token"))
        .join(F.broadcast(prefix_index), "token")
        .filter(n_tokens >= F.col("needed"))
        .filter(n_tokens - F.col("position") >= F.col("needed"))
    )
    # A block can join on several prefix tokens; deduplicate by keeping only the first.
    verified = candidates.filter(
        (F.array_min(overlap) == F.col("token")) & (F.size(overlap) >= F.col("needed"))
    )
    return verified.withColumn("containment", F.size(overlap) / F.size("wanted"))


def _rank_by_frequency(blocks: DataFrame, token_count: int) -> list[int]:
    """Return each token's rank, rarest first. Collects one count per catalog token."""
    block_counts = (
        blocks.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    frequency = np.zeros(token_count, np.int64)
    for token, count in block_counts.collect():
        frequency[token] = count
    return np.argsort(np.argsort(frequency, kind="stable")).tolist()


def _read(batch: pa.RecordBatch, catalog: LicenseCatalog) -> Columns:
    words = Words.of(pc.ascii_lower(batch["text"]))
    vocabulary = pa.array(list(catalog.vocabulary), words.values.type)
    tokens = pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy()
    phrase_matches = _find_phrase_positions(words, tokens, catalog)
    blocks = _build_blocks(words, tokens, catalog)
    return batch["doc_id"], batch["text_hash"], words.counts, phrase_matches, blocks


def _find_phrase_positions(
    words: Words, tokens: np.ndarray, catalog: LicenseCatalog
) -> list[list[tuple]]:
    matches = [[] for _ in words.counts]
    for label, phrase in catalog.phrases:
        first, *rest = catalog.word_tokens(phrase)
        starts = np.flatnonzero(tokens == first)
        starts = starts[starts + len(rest) < words.firsts[words.text_of(starts) + 1]]
        for offset, token in enumerate(rest, 1):
            starts = starts[tokens[starts + offset] == token]
        for start, row_index in zip(starts, words.text_of(starts)):
            matches[row_index].append((start - words.firsts[row_index], label))
    return matches


def _find_known_tokens(
    words: Words, tokens: np.ndarray, catalog: LicenseCatalog
) -> Columns:
    """Return the starting word positions and token ids of in-vocabulary unigrams and bigrams."""
    positions = np.flatnonzero(tokens >= 0)
    starts = positions[:-1][
        (np.diff(positions) == 1) & (np.diff(words.text_of(positions)) == 0)
    ]
    catalog_bigrams = pa.array(
        [left << 32 | right for left, right in catalog.pairs], pa.int64()
    )
    text_bigrams = tokens[starts].astype(np.int64) << 32 | tokens[starts + 1]
    indices = pc.index_in(text_bigrams, catalog_bigrams).fill_null(-1).to_numpy()
    bigram_tokens = indices[indices >= 0] + len(catalog.vocabulary)
    return np.append(positions, starts[indices >= 0]), np.append(
        tokens[positions], bigram_tokens
    )


def _build_blocks(
    words: Words, word_tokens: np.ndarray, catalog: LicenseCatalog
) -> pa.ListArray:
    """Return each text's blocks as (start offset, in-vocabulary tokens), omitting empty blocks."""
    positions, tokens = _find_known_tokens(words, word_tokens, catalog)
    offsets = positions - words.firsts[words.text_of(positions)]
    latest_starts = positions - offsets % catalog.stride
    in_overlap = offsets >= catalog.stride
    starts, tokens = distinct_pairs(
        np.append(latest_starts, latest_starts[in_overlap] - catalog.stride),
        np.append(tokens, tokens[in_overlap]),
    )
    bounds = find_run_starts(starts)
    row_indices = words.text_of(starts[bounds])
    token_lists = pa.ListArray.from_arrays(
        np.append(bounds, len(tokens)).astype(np.int32), tokens
    )
    blocks = pa.StructArray.from_arrays(
        [starts[bounds] - words.firsts[row_indices], token_lists], ["start", "tokens"]
    )
    return lists_by_row(row_indices, blocks, len(words.counts))


def _split_words(text: str) -> list[bytes]:
    return Words.of(pc.ascii_lower(pa.array([text]))).values.to_pylist()


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
