"""Benchmark decontamination that also detects questions whose numbers, names or units were substituted.

Each text is normalized to a *template*: lowercased, stripped of punctuation, and with a typed slot for every number,
name and unit. "Alice ran 3 km." and "Bob ran twelve miles!" both become "NAME ran NUMBER UNIT". Sliding windows
(n-grams) of the templates are hash-joined with those of the benchmark, and hits are aggregated per alignment, the
offset between the document and item positions.

Thousands of items may start with the same *boilerplate*, and a hash join would pair each of them with every document
that contains it. Such windows are deferred: they are only looked up at alignments seeded by the item's other windows.

A window that is mostly slots would match almost anything by template, so it seeds alignments by its exact wording.
It is also indexed a second time, as a *loose* window, to be compared by template at the seeded alignments.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    every,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    when,
)

from specloom.llm import slot_words
from specloom.llm.arrays import (
    SpanHasher,
    concat_ranges,
    find_runs,
    find_runs_from_breaks,
    mix64,
)
from specloom.llm.batches import (
    CHUNK_BYTES,
    Batches,
    iter_blocks,
    iter_chunks,
    to_list_array,
    map_batches,
)
from specloom.llm.characters import (
    CAPITAL,
    DIGIT,
    LETTER,
    SYMBOL,
    to_lower_case,
    split_tokens,
)
from specloom.llm.corpus import (
    DOC_TYPE,
    join_with_key_counts,
    to_keyed_rows,
    to_keyed_texts,
    save,
    broadcast_or_salted_join,
)

WINDOW = 8
MIN_TOKENS = 13
MIN_ITEM_TOKENS = 5
MIN_LITERALS = 3

LITERAL, NUMBER, NAME, UNIT, _FUNCTION_WORD = range(5)

# The bitset that filters out non-matching windows before the join has 2**26 bits, regardless of benchmark size.
_PREFILTER_BITS = 26
# A window is boilerplate if it occurs more often than this in the benchmark. The threshold does not affect results.
_BOILERPLATE_OCCURRENCES = 16
_JOIN_KEY = ["template", "length"]
_ROLE_SCHEMA = "loose boolean, seeds boolean"
_WINDOW_SCHEMA = (
    "position int, length int, template bigint, wording bigint, fillers array<bigint>"
)

# Slots never span an ideograph or a lowercase word that is not a number or unit, so long texts can be split after one.
_SLOT_WORD_PATTERN = "|".join(
    map(re.escape, (slot_words.NUMBERS + slot_words.UNITS).split())
)
_DEFINITE_LITERAL_PATTERN = re.compile(
    rf"[\u4e00-\u9fa5]|\s(?!(?:{_SLOT_WORD_PATTERN})\s)[a-zà-öø-ÿα-ωа-я]+\s", re.ASCII
)
_DIGIT_SEPARATOR_PATTERN = re.compile(r"(?<=\d)[^\w\s](?=\d)")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` per document, given a benchmark of ``item_id, text``.

    A match requires windows at a single alignment to cover ``min_tokens`` tokens of an item, or all of a shorter item.
    Its slots must be consistent: names and units map one-to-one. Numbers are unconstrained, since two quantities in a
    question can be equal by chance. Each match reports ``item_id``, ``n_tokens``, the ``coverage`` of the item, and
    whether it is ``reparameterized`` rather than verbatim.

    Modified windows with fewer than three literal (non-slot) tokens count alongside a window that has at least three
    or is verbatim. On their own, they only match an entire item that has at least three literal tokens in total.

    Null and empty texts are never contaminated. A multi-word name or number is one token. Items with fewer than five
    tokens only match verbatim, and are skipped as uninformative if they also have fewer than five words. Duplicate
    items count once, and items without an id are reported with a null ``item_id``.
    """
    doc_keys, matches = _find_matches(docs, benchmark, window, min_tokens)
    matches_by_doc = matches.groupBy("doc").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    joined = doc_keys.join(matches_by_doc, "doc", "left")
    return joined.selectExpr(
        "doc.doc_id",
        "matches IS NOT NULL AS contaminated",
        "nvl(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """Drop the rows of ``docs`` that `find_contamination` flags, preserving all columns."""
    _, matches = _find_matches(docs, benchmark, window, min_tokens)
    contaminated = save(matches.select("doc"), "contaminated")
    return to_keyed_rows(docs).join(contaminated, "doc", "left_anti").select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, min_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's ``doc`` key and the best ``match`` per document and item, scanning the texts only once."""
    # Names cannot be detected in an all-lowercase or all-uppercase copy, so also index those variants of each item.
    case_variants = expr("array_distinct(array(text, lower(text), lower(upper(text))))")
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    ).dropna(subset="text")
    items = items.distinct().withColumn("text", explode(case_variants))
    items = items.selectExpr("struct(item_id, hash(text) AS spelling) AS item", "text")
    item_schema = f"item struct<item_id: bigint, spelling: int>, n_tokens int, {_ROLE_SCHEMA}, {_WINDOW_SCHEMA}"
    index = save(map_batches(items, _item_windows, item_schema, window), "benchmark")

    n_indexed, lengths = index.agg(count("*"), collect_set("length")).first()
    sieve = docs.sparkSession.sparkContext.broadcast(_build_prefilter(index))
    schema = f"doc {DOC_TYPE}, windows array<struct<{_WINDOW_SCHEMA}>>"
    candidates = save(
        map_batches(
            to_keyed_texts(docs), _document_windows, schema, lengths or [window], sieve
        ),
        "windows",
    )
    hits = _join_windows(
        candidates.select("doc", inline("windows")),
        index,
        n_indexed * (96 + 8 * window),
        min_tokens,
    )
    return candidates.select("doc"), _select_best_matches(hits, min_tokens)


def _join_windows(
    doc_windows: DataFrame, index: DataFrame, index_bytes: int, min_tokens: int
) -> DataFrame:
    """Join document windows to the benchmark index at every alignment that could produce a match."""
    boilerplate = _find_boilerplate_positions(index, min_tokens)
    index = index.withColumnsRenamed(
        {name: f"item_{name}" for name in ("position", "wording", "fillers")}
    )
    seeds = index.filter("seeds")
    deferred = index.filter("NOT seeds")
    if boilerplate is not None:
        deferred = deferred.unionByName(
            seeds.join(boilerplate, boilerplate.columns, "left_semi")
        )
        seeds = seeds.join(boilerplate, boilerplate.columns, "left_anti")
    elif deferred.isEmpty():
        return broadcast_or_salted_join(
            doc_windows, index, index_bytes, _JOIN_KEY, ["doc"], "inner"
        )

    seed_hits = save(
        broadcast_or_salted_join(
            doc_windows, seeds, index_bytes, _JOIN_KEY, ["doc"], "inner"
        ),
        "seeds",
    )
    alignments = seed_hits.selectExpr(
        "doc", "item", "position - item_position AS shift"
    ).distinct()
    expected = broadcast_or_salted_join(
        alignments, deferred, index_bytes, ["item"], ["doc"], "inner"
    )
    expected = expected.withColumn("position", expr("item_position + shift")).drop(
        "shift"
    )
    return seed_hits.unionByName(
        expected.join(doc_windows, ["doc", "position", *_JOIN_KEY])
    )


def _find_boilerplate_positions(index: DataFrame, min_tokens: int) -> DataFrame | None:
    """Return ``item, item_position`` of the windows to defer, or None if the benchmark has no boilerplate.

    Each item's most frequent windows are deferred as long as they and its loose windows cover too few tokens for a
    match. This guarantees that every match contains at least one seed window.
    """
    strict = index.filter("NOT loose")
    counts = (
        strict.groupBy(*_JOIN_KEY)
        .count()
        .filter(col("count") > _BOILERPLATE_OCCURRENCES)
    )
    if counts.isEmpty():
        return None
    frequent = join_with_key_counts(
        strict, save(counts, "stock"), _JOIN_KEY, ["item", "position"], "inner"
    )
    positions_by_frequency = expr(
        "sort_array(collect_list(struct(-count, position))).position AS positions"
    )
    loose_tokens = expr(
        "array_distinct(flatten(collect_list(sequence(position, position + length - 1)))) AS tokens"
    )
    loose = index.filter("loose").groupBy("item").agg(loose_tokens)
    per_item = (
        frequent.groupBy("item", "n_tokens", "length")
        .agg(positions_by_frequency)
        .join(loose, "item", "left")
    )
    match_threshold = least("n_tokens", lit(min_tokens))

    def add_window(tokens: Column, position: Column) -> Column:
        return array_union(tokens, sequence(position, position + col("length") - 1))

    def add_if_below_threshold(tokens: Column, position: Column) -> Column:
        extended = add_window(tokens, position)
        return when(size(extended) < match_threshold, extended).otherwise(tokens)

    deferred = aggregate(
        "positions",
        coalesce("tokens", array()).cast("array<int>"),
        add_if_below_threshold,
    )
    covered = per_item.withColumn("tokens", deferred).filter(
        size("tokens") < match_threshold
    )
    covered_positions = F.filter(
        "positions",
        lambda position: add_window(col("tokens"), position) == col("tokens"),
    )
    return save(
        covered.select("item", explode(covered_positions).alias("item_position")),
        "stock",
    )


def _select_best_matches(hits: DataFrame, min_tokens: int) -> DataFrame:
    def collect_distinct(elements: Column) -> Column:
        # The collected set is bounded: an alignment has at most one window per item token.
        return array_distinct(flatten(collect_set(elements)))

    covered = expr("sequence(item_position, item_position + length - 1)")

    def count_tokens_if_consistent(condition: Column) -> Column:
        bindings = collect_distinct(
            when(condition, arrays_zip("item_fillers", "fillers"))
        )
        n_fillers = least(
            *(
                size(array_distinct(bindings[side]))
                for side in ("item_fillers", "fillers")
            )
        )
        return when(
            size(bindings) == n_fillers,
            size(collect_distinct(when(condition, covered))),
        )

    alignments = hits.groupBy(
        "doc", "item", "n_tokens", expr("position - item_position")
    ).agg(
        count_tokens_if_consistent(lit(True)).alias("n_matched"),
        count_tokens_if_consistent(~col("loose")).alias("n_firm"),
        size(collect_distinct(when(expr("wording = item_wording"), covered))).alias(
            "n_verbatim"
        ),
        every("loose").alias("all_loose"),
    )
    # A slot conflict in a loose window does not invalidate the tokens matched by the other windows.
    n_matched = expr(
        "coalesce(if(all_loose AND n_matched < n_tokens, NULL, n_matched), n_firm, n_verbatim)"
    )
    scored = alignments.withColumn("n", n_matched)
    match = expr(
        "struct(item.item_id, n AS n_tokens, n / n_tokens AS coverage, n > n_verbatim AS reparameterized)"
    )
    qualifying = scored.filter(col("n") >= least("n_tokens", lit(min_tokens)))
    best_match = max_by(match, expr("struct(n / n_tokens, n = n_verbatim, n)"))
    return qualifying.groupBy("doc", "item.item_id").agg(best_match.alias("match"))


def _build_prefilter(index: DataFrame) -> np.ndarray:
    """Build a bitset indexed by the leading bits of the benchmark's window hashes."""
    bit_indices = index.selectExpr(
        f"shiftrightunsigned(template, {64 - _PREFILTER_BITS}) AS place"
    )
    words = (
        bit_indices.groupBy(expr("place div 64"))
        .agg(expr("bit_or(shiftleft(1L, place % 64))"))
        .toArrow()
    )
    bitset = np.zeros(2**_PREFILTER_BITS // 64, np.int64)
    bitset[words[0].to_numpy()] = words[1].to_numpy()
    return bitset.view(np.uint64)


class Templates(NamedTuple):
    """Per-token arrays for a batch of texts: source text index, slot type, and hash of the lowercased token."""

    owners: np.ndarray
    slots: np.ndarray
    values: np.ndarray


def canonicalize(texts: Sequence[str]) -> Templates:
    """Tokenize the texts, assign each token a slot type, and drop punctuation.

    A name is a run of capitalized words other than function words. A number is a run of number words or of digits
    with separators. A unit is a known unit directly after a number, or a unit symbol directly before one.
    """
    code_points, char_classes, starts, ends, text_ids = split_tokens(texts)
    hasher = SpanHasher(to_lower_case(code_points))
    hashes = hasher.spans(starts, ends)
    if not len(hashes):
        return Templates(text_ids, np.empty(0, np.uint8), hashes)
    lexicon_hashes, lexicon_types = _build_lexicon()
    lexicon_indices = lexicon_hashes.searchsorted(hashes) % len(lexicon_hashes)
    word_types = np.where(
        lexicon_hashes[lexicon_indices] == hashes,
        lexicon_types[lexicon_indices],
        LITERAL,
    )

    initials = char_classes[starts]
    slots = np.where(
        (initials == CAPITAL)
        & (char_classes[starts + 1] == LETTER)
        & (word_types == LITERAL),
        NAME,
        LITERAL,
    )
    slots[(initials == DIGIT) | (word_types == NUMBER)] = NUMBER
    same_text = text_ids[1:] == text_ids[:-1]
    after_number = np.append(False, (slots[:-1] == NUMBER) & same_text)
    before_number = np.append((slots[1:] == NUMBER) & same_text, False)
    slots[
        (word_types == UNIT) & (after_number | (before_number & (initials == SYMBOL)))
    ] = UNIT

    keep_indices = np.flatnonzero((initials != SYMBOL) | (slots == UNIT))
    text_ids, slots, hashes, starts, ends = (
        column[keep_indices] for column in (text_ids, slots, hashes, starts, ends)
    )
    continues_slot = (
        (slots[1:] == slots[:-1])
        & (slots[1:] != LITERAL)
        & (starts[1:] - ends[:-1] == 1)
    )
    continues_slot &= code_points[ends[:-1]] != ord("\n")
    if not continues_slot.any():
        return Templates(text_ids, slots, hashes)
    offsets, counts = find_runs_from_breaks(~continues_slot)
    return Templates(
        text_ids[offsets],
        slots[offsets],
        hasher.spans(starts[offsets], ends[offsets + counts - 1]),
    )


@cache
def _build_lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the number, unit and function words, and the type of each."""
    tokens = split_tokens(
        [slot_words.NUMBERS, slot_words.UNITS, slot_words.FUNCTION_WORDS]
    )
    hashes = SpanHasher(tokens.points).spans(tokens.starts, tokens.ends)
    order = hashes.argsort(kind="stable")
    return (
        hashes[order],
        np.array([NUMBER, UNIT, _FUNCTION_WORD], np.uint8)[tokens.owners[order]],
    )


class _Windows:
    """Sliding windows over a batch of templates. Positions are offset by the ``n_skipped`` omitted leading tokens."""

    def __init__(self, templates: Templates, n_texts: int, n_skipped: int = 0):
        self.owners, self.slots, self.values = templates
        self.n_tokens = np.bincount(self.owners, minlength=n_texts)
        self._n_skipped = n_skipped
        self.first_tokens = np.cumsum(self.n_tokens) - self.n_tokens
        self._templates = SpanHasher(
            np.where(self.slots == LITERAL, self.values, self.slots.astype(np.uint64))
        )
        self._wordings = SpanHasher(self.values)
        self._n_literals = np.append(0, np.cumsum(self.slots == LITERAL))

    def of_length(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of all windows of the given length."""
        starts = concat_ranges(
            self.first_tokens, np.maximum(self.n_tokens - length + 1, 0)
        )
        return starts, starts + length

    def n_literals(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the literal tokens in each window."""
        return self._n_literals[ends] - self._n_literals[starts]

    def vague(
        self, starts: np.ndarray, ends: np.ndarray, min_length: int = MIN_ITEM_TOKENS
    ) -> np.ndarray:
        """Return a mask of the windows with too few tokens or literals to be matched by template alone."""
        return (ends - starts < min_length) | (
            self.n_literals(starts, ends) < MIN_LITERALS
        )

    def keys(
        self, starts: np.ndarray, ends: np.ndarray, by_wording: np.ndarray
    ) -> np.ndarray:
        """Compute each window's join key: its template hash, or its wording hash where ``by_wording`` is set."""
        keys = self._templates.spans(starts, ends)
        keys[by_wording] = mix64(
            self._wordings.spans(starts[by_wording], ends[by_wording])
        )
        return keys

    def columns(
        self, starts: np.ndarray, ends: np.ndarray, by_wording: np.ndarray
    ) -> Iterator:
        """Yield the ``_WINDOW_SCHEMA`` columns for the given windows. ``fillers`` holds their name and unit hashes."""
        text_ids = self.owners[starts]
        lengths = ends - starts
        yield from (starts - self.first_tokens[text_ids] + self._n_skipped, lengths)
        yield self.keys(starts, ends, by_wording).view(np.int64)
        yield self._wordings.spans(starts, ends).view(np.int64)
        token_indices = concat_ranges(starts, lengths)
        is_filler = self.slots[token_indices] >= NAME
        n_fillers = np.bincount(
            np.arange(len(starts)).repeat(lengths)[is_filler], minlength=len(starts)
        )
        yield to_list_array(
            self.values[token_indices[is_filler]].view(np.int64), n_fillers
        )


def _item_windows(batches: Batches, window: int):
    for chunk in iter_chunks(batches):
        texts = chunk["text"].to_pylist()
        windows = _Windows(canonicalize(texts), len(chunk))
        is_short = (
            np.maximum(windows.n_tokens, _count_words(texts)) >= MIN_ITEM_TOKENS
        ) & (windows.n_tokens < window)
        short_item_bounds = (
            windows.first_tokens[is_short],
            (windows.first_tokens + windows.n_tokens)[is_short],
        )
        starts, ends = map(np.append, windows.of_length(window), short_item_bounds)
        is_ambiguous = windows.vague(starts, ends, min(window, MIN_ITEM_TOKENS))
        indices, is_loose = _append_selected_indices(
            is_ambiguous & (ends - starts < windows.n_tokens[windows.owners[starts]])
        )
        is_seed = ~is_loose | _mark_fallback_seeds(windows, starts, ends)[indices]
        text_ids = windows.owners[starts[indices]]
        columns = windows.columns(
            starts[indices], ends[indices], is_ambiguous[indices] & ~is_loose
        )
        yield chunk["item"].take(text_ids), windows.n_tokens[
            text_ids
        ], is_loose, is_seed, *columns


def _count_words(texts: Sequence[str]) -> np.ndarray:
    """Count the words in each text before runs are merged into slots. A number such as 1,250.5 is one word."""
    _, char_classes, starts, _, text_ids = split_tokens(
        [_DIGIT_SEPARATOR_PATTERN.sub("", text) for text in texts]
    )
    return np.bincount(text_ids[char_classes[starts] != SYMBOL], minlength=len(texts))


def _append_selected_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all indices followed by those selected by ``mask``, and a mask marking the appended duplicates."""
    indices = np.append(np.arange(len(mask)), np.flatnonzero(mask))
    return indices, np.arange(len(indices)) >= len(mask)


def _mark_fallback_seeds(
    windows: _Windows, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Mark the window with the most literals in each item that reaches ``MIN_LITERALS`` overall but in no window."""
    text_ids = windows.owners[starts]
    n_literals = windows.n_literals(starts, ends)
    order = np.lexsort((-n_literals, text_ids))
    has_most_literals = np.zeros(len(starts), bool)
    has_most_literals[order[find_runs(text_ids[order])[0]]] = True
    n_item_literals = windows.n_literals(
        windows.first_tokens, windows.first_tokens + windows.n_tokens
    )
    return (
        has_most_literals
        & (n_literals < MIN_LITERALS)
        & (n_item_literals[text_ids] >= MIN_LITERALS)
    )


def _document_windows(batches: Batches, lengths: Sequence[int], sieve: Broadcast):
    for chunk in iter_chunks(batches):
        text_ids, candidates = zip(
            *iter_prefiltered_windows(chunk["text"].to_pylist(), lengths, sieve.value)
        )
        yield chunk["doc"], to_list_array(
            pa.concat_arrays(candidates),
            np.bincount(np.concatenate(text_ids), minlength=len(chunk)),
        )


def iter_prefiltered_windows(
    texts: Sequence[str],
    lengths: Sequence[int],
    sieve: np.ndarray,
    block_size: int = CHUNK_BYTES,
) -> Iterator[tuple[np.ndarray, pa.StructArray]]:
    """Yield, per block, the text indices and structs of the windows that pass the prefilter bitset ``sieve``."""
    overlap = Templates(*np.empty((2, 0), int), np.empty(0, np.uint64))
    n_skipped = 0
    for block in iter_blocks(texts, _DEFINITE_LITERAL_PATTERN, block_size):
        templates = Templates(*map(np.append, overlap, canonicalize(block)))
        windows = _Windows(templates, len(block), n_skipped)
        starts, ends = map(np.concatenate, zip(*map(windows.of_length, lengths)))
        indices, by_wording = _append_selected_indices(windows.vague(starts, ends))
        starts, ends = starts[indices], ends[indices]
        bit_indices = windows.keys(starts, ends, by_wording) >> (64 - _PREFILTER_BITS)
        selected = np.flatnonzero((sieve[bit_indices >> 6] >> (bit_indices & 63)) & 1)
        selected = selected[ends[selected] > len(overlap.values)]
        selected = selected[starts[selected].argsort()]
        columns = list(
            windows.columns(starts[selected], ends[selected], by_wording[selected])
        )
        candidates = pa.StructArray.from_arrays(
            columns, [field.split()[0] for field in _WINDOW_SCHEMA.split(",")]
        )
        yield windows.owners[starts[selected]], candidates

        n_consumed = max(len(templates.values) - max(lengths) + 1, 0)
        overlap = Templates(*(column[n_consumed:] for column in templates))
        n_skipped = n_skipped + n_consumed
