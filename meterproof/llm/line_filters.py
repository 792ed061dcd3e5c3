"""Candidate filters for an exact Jaccard similarity join on lines, with no false negatives.

With all words ordered by rarity, two similar lines share a word among the first few of each (prefix
filter), early enough in both for the remaining words to reach the required overlap (positional
filter), and have similar sizes (length filter). See Xiao, Wang, Lin and Yu, Efficient similarity
joins for near duplicate detection, 2008.

Each line also has a bitmap in which every word toggles one bit. The Hamming distance between two
bitmaps is a lower bound on the number of words in which the lines differ, so most pairs are pruned
without fetching their text. See Sandes, Teodoro and Melo, Bitmap filter, 2020.

Words within a line are deduplicated by 64-bit hash. A token is 31 bits of that hash, and token
collisions only add candidates.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash

from meterproof.llm.batches import (
    binary_array,
    rechunk_batches,
    list_array,
    positions_within_runs,
    range_pairs,
)
from meterproof.llm.words import word_hashes

TEXT_BYTES = 512 * 1024
N_HASH_SLOTS = 1 << 20
SLOTS_PER_ROW = 1 << 12
TOKEN_MASK = (1 << 31) - 1

# Maximum distinct words per line in each size band except the last. Band n uses 64 << n bitmap bits.
BAND_LIMITS = (72, 180, 420, 940)

PROFILE_SCHEMA = "line_hash binary, doc_id bigint, mark bigint, size int, prefix array<int>, bitmap binary"
BLOCK_SCHEMA = "bucket int, band int, postings binary"
CANDIDATE_SCHEMA = "doc_id bigint, line_no int, other_id bigint, other_no int"


def count_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's tokens per hash slot and yield the counts as rows of a fixed-size table."""
    counts = np.zeros(N_HASH_SLOTS, np.int64)
    for chunk in rechunk_batches(batches, "text", TEXT_BYTES):
        _, hashes = word_hashes(chunk["text"].cast(pa.binary()).to_pylist())
        np.add.at(counts, hashes & N_HASH_SLOTS - 1, 1)
    rows = [row.tobytes() for row in counts.reshape(-1, SLOTS_PER_ROW)]
    yield pa.record_batch({"row": np.arange(len(rows)), "counts": rows})


def profile_lines(
    batches: Iterable[pa.RecordBatch], rarity: np.ndarray, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compute the hash, size, prefix and bitmap of each line that contains at least one word.

    ``mark`` packs the line number within the document (high 32 bits) and the line's CRC-32 (low 32).
    """
    for chunk in rechunk_batches(batches, "text", TEXT_BYTES):
        lines_by_doc = [
            text.split(b"\n") for text in chunk["text"].cast(pa.binary()).to_pylist()
        ]
        lines = list(chain.from_iterable(lines_by_doc))
        n_lines = np.array([len(doc) for doc in lines_by_doc])
        line_idx, tokens = _distinct_words(lines)
        sizes = np.bincount(line_idx, minlength=len(lines))

        rarity_classes = rarity[tokens & N_HASH_SLOTS - 1].astype(np.int64)
        sorted_keys = np.sort(line_idx << 39 | rarity_classes << 31 | tokens)
        n_prefix = np.minimum(sizes - _ceil_fraction(sizes, threshold) + 1, sizes)
        prefix = (
            sorted_keys[
                np.repeat(sizes.cumsum() - sizes, n_prefix)
                + positions_within_runs(n_prefix)
            ]
            & TOKEN_MASK
        )

        widths = 64 << np.searchsorted(BAND_LIMITS, sizes)
        ends = widths.cumsum()
        bit_idx = (ends - widths)[line_idx] + (tokens >> 20 & (widths - 1)[line_idx])
        bitmaps = np.packbits(
            (np.bincount(bit_idx, minlength=ends[-1]) & 1).astype(np.uint8)
        )

        columns = {
            "line_hash": list(map(xxhash.xxh3_128_digest, lines)),
            "doc_id": np.repeat(chunk["doc_id"].to_numpy(), n_lines),
            "mark": positions_within_runs(n_lines) << 32
            | np.fromiter(map(crc32, lines), np.int64),
            "size": sizes.astype(np.int32),
            "prefix": list_array(prefix.astype(np.int32), n_prefix),
            "bitmap": binary_array(bitmaps, ends // 8),
        }
        yield pa.record_batch(columns).filter(sizes > 0)


def pack_postings(
    batches: Iterable[pa.RecordBatch],
    threshold: Fraction,
    bucket_width: int,
    slot_mask: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Build a posting for each prefix token selected by ``slot_mask``, in blocks by bucket and band.

    A pair is compared in the band of its shorter line, so each line is also replicated to the lower
    bands that could contain a match, with its bitmap XOR-folded to that band's width.
    """
    for chunk in rechunk_batches(batches, "bitmap"):
        sizes = chunk["size"].to_numpy().astype(np.int64)
        max_band, min_band = (
            np.searchsorted(BAND_LIMITS, n)
            for n in (sizes, _ceil_fraction(sizes, threshold))
        )
        bitmap_words = np.frombuffer(b"".join(chunk["bitmap"].to_pylist()), np.uint64)
        word_line = np.repeat(np.arange(len(max_band)), 1 << max_band)
        word_pos = positions_within_runs(1 << max_band)
        n_prefix = chunk["prefix"].value_lengths().to_numpy()
        tokens = chunk["prefix"].flatten().to_numpy()
        position = positions_within_runs(n_prefix)
        line_idx = np.repeat(np.arange(len(max_band)), n_prefix)
        token_idx = np.flatnonzero(slot_mask[tokens % N_HASH_SLOTS])
        token_idx = token_idx[tokens[token_idx].argsort()]
        for band in range(min_band.min(), max_band.max() + 1):
            folded = np.zeros(len(max_band) << band, np.uint64)
            np.bitwise_xor.at(
                folded, (word_line << band) + word_pos % (1 << band), bitmap_words
            )
            selected = token_idx[
                ((min_band <= band) & (band <= max_band))[line_idx[token_idx]]
            ]
            lines = line_idx[selected]
            postings = np.empty(len(selected), _posting_dtype(band))
            postings["token"], postings["position"] = (
                tokens[selected],
                position[selected],
            )
            postings["doc_id"] = chunk["doc_id"].to_numpy()[lines]
            postings["line_no"] = chunk["mark"].to_numpy()[lines] >> 32
            postings["size"], postings["bitmap"] = (
                sizes[lines],
                folded.reshape(len(max_band), -1)[lines],
            )
            buckets, counts = np.unique(
                postings["token"] // bucket_width, return_counts=True
            )
            blocks = binary_array(
                postings.view(np.uint8), counts.cumsum() * postings.itemsize
            )
            bands = np.full(len(buckets), band, np.int32)
            yield pa.record_batch(
                {"bucket": buckets, "band": bands, "postings": blocks}
            )


def find_candidate_pairs(
    blocks: pa.Table, threshold: Fraction, exhaustive: bool
) -> pa.Table:
    """Pair each line in a probe block (``asks``) with earlier lines in any block that pass all filters.

    Unless ``exhaustive``, each posting stops at its first candidate, so a large cluster of similar
    lines takes roughly linear time. In that mode, a line compared against only one of several shards
    is also returned with a null match, because another shard may still contain one.
    """
    buffers = blocks["postings"].to_pylist()
    postings = np.frombuffer(
        b"".join(buffers), _posting_dtype(blocks["band"][0].as_py())
    )
    is_probe = np.repeat(
        blocks["asks"].to_numpy(),
        [len(buffer) // postings.itemsize for buffer in buffers],
    )
    keys = postings["token"].astype(np.int64) << 32 | postings["size"]
    order = keys.argsort()
    table = {name: postings[name][order] for name in postings.dtype.names}
    pairs = _match_postings(
        table, keys[order], np.flatnonzero(is_probe[order]), threshold, exhaustive
    )
    columns = [table[name][rows] for rows in pairs for name in ("doc_id", "line_no")]
    candidates = pa.table(columns, names=["doc_id", "line_no", "other_id", "other_no"])
    if not exhaustive and blocks["n_shards"][0].as_py() > 1:
        unresolved = pa.table({name: table[name] for name in ("doc_id", "line_no")})
        candidates = pa.concat_tables(
            [candidates, unresolved], promote_options="default"
        )
    return candidates


def _match_postings(
    table: dict[str, np.ndarray],
    keys: np.ndarray,
    probes: np.ndarray,
    threshold: Fraction,
    exhaustive: bool,
) -> np.ndarray:
    """Return (later line, earlier line) candidates as indices into postings sorted by token and size."""
    size = table["size"].astype(np.int64)
    doc_id = table["doc_id"]
    line_no = table["line_no"]
    remaining = size - table["position"]
    overlap_ratio = threshold / (1 + threshold)
    base_key = keys[probes] - size[probes]
    max_size = (
        remaining[probes] * overlap_ratio.denominator // overlap_ratio.numerator
        - size[probes]
    )
    starts = keys.searchsorted(base_key + _ceil_fraction(size[probes], threshold))
    stops = keys.searchsorted(base_key + max_size, "right")
    matches = [np.empty((2, 0), np.int64)]
    is_done = np.zeros(len(keys), bool)
    scan_width = 8
    while (is_active := (starts < stops) & ~is_done[probes]).any():
        probes = probes[is_active]
        starts = starts[is_active]
        stops = stops[is_active]
        for a, b in range_pairs(starts, np.minimum(stops, starts + scan_width)):
            a = probes[a]
            in_doc_order = np.flatnonzero(doc_id[a] >= doc_id[b])
            a, b = a[in_doc_order], b[in_doc_order]
            total_size = size[a] + size[b]
            min_overlap = _ceil_fraction(total_size, overlap_ratio)
            hamming = np.bitwise_count(table["bitmap"][a] ^ table["bitmap"][b]).sum(
                axis=1
            )
            passed = np.flatnonzero(
                (remaining[b] >= min_overlap)
                & (hamming <= total_size - 2 * min_overlap)
            )
            a, b = np.stack([a[passed], b[passed]])[:, hamming[passed].argsort()]
            pairs = np.stack([a, b])[
                :, (doc_id[a] > doc_id[b]) | (line_no[a] > line_no[b])
            ]
            if not exhaustive:
                pairs = pairs[:, np.unique(pairs[0], return_index=True)[1]]
                is_done[pairs[0]] = True
            matches.append(pairs)
        starts = starts + scan_width
        scan_width = 4 * scan_width
    return np.concatenate(matches, axis=1)


def _distinct_words(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the words of each line and return their line indices and tokens in arbitrary order."""
    line_idx, hashes = word_hashes(lines)
    salted = hashes + line_idx
    order = salted.argsort()
    salted = salted[order]
    order = order[np.diff(salted, prepend=~salted[:1]) != 0]
    return line_idx[order], hashes[order] & TOKEN_MASK


def _ceil_fraction(counts: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Return ``ceil(counts * ratio)``, using integer arithmetic to avoid floating-point error."""
    return (counts * ratio.numerator + (ratio.denominator - 1)) // ratio.denominator


def _posting_dtype(band: int) -> np.dtype:
    fields = [(name, "<i4") for name in ("token", "size", "position", "line_no")]
    return np.dtype([*fields, ("doc_id", "<i8"), ("bitmap", "<u8", (1 << band,))])
