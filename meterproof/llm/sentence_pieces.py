"""Encoding and decoding with a SentencePiece model.

Each task splits a chunk of documents at the space markers, deduplicates the words, segments them in
a single trie traversal, and reassembles each document from the token ids of its words. No shuffle
is needed. The ``sentencepiece`` library is only used to load the model and normalise the text.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterproof.llm.batches import binary_array, rechunk_batches, list_array
from meterproof.llm.corpus import select_id_and_text
from meterproof.llm.piece_lattice import Lattice

SPACE_MARKER = "▁"
TRIE_BYTES = 16 * 1024 * 1024
OUTPUT_BYTES = 1024 * 1024
UNKNOWN_PENALTY = 10


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenise the text of each row in ``docs`` and return ``doc_id, ids, round_trips``.

    ``round_trips`` is true if decoding ``ids`` reproduces the text. It is false if normalisation
    changes the text, the model cannot represent a character, or the text itself contains the space
    marker U+2581.

    Null or empty text produces no ids. Rows with a null or duplicate ``doc_id`` are encoded as
    usual. Other columns are ignored, and empty input gives an empty result.
    """
    model_bc = _broadcast_model(docs, model_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _get_worker_model(model_bc)
        for chunk in rechunk_batches(batches, "text", TRIE_BYTES):
            encoded_words, word_indices = model.encode_words(
                text.as_py() for text in chunk["text"]
            )
            for batch in rechunk_batches(
                [chunk.append_column("words", word_indices)], "text", OUTPUT_BYTES
            ):
                ids = _unpack_ids(_concat_parts(encoded_words, batch["words"]))
                columns = [
                    batch["doc_id"],
                    ids,
                    pc.equal(model.decode(ids), batch["text"]),
                ]
                yield pa.record_batch(columns, names=["doc_id", "ids", "round_trips"])

    schema = "doc_id bigint, ids array<int>, round_trips boolean"
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each ``doc_id, ids`` row into ``doc_id, text``.

    A null list is treated as empty. Control ids produce no text. Null and out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_bc = _broadcast_model(encoded, model_path)

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_get_worker_model(model_bc).decode, batches)

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    return encoded.select("doc_id", decode_ids(ids).alias("text"))


class PieceModel:
    """A unigram or BPE model whose pieces do not cross word boundaries."""

    def __init__(self, proto: bytes):
        self._file = processor = SentencePieceProcessor(model_proto=proto)
        self._spelling = {}
        self._byte_ids = {}
        scores = {}
        surfaces = []
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = _pack_id(piece_id)
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                self._spelling[piece], scores[piece] = _pack_id(
                    piece_id
                ), processor.get_score(piece_id)
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores):
            raise ValueError("the model has pieces that span words")
        self._surfaces = pa.array(surfaces, pa.binary())
        self._added_prefix = (
            b" " if processor.normalize("a").startswith(SPACE_MARKER) else b""
        )
        unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._lattice = Lattice(scores, _is_bpe(processor), unknown_score, self._spell)

    def encode_words(self, texts: Iterable[str]) -> tuple[pa.BinaryArray, pa.ListArray]:
        """Return the packed ids of each distinct word, and each text as indices into those words."""
        words, n_words = _split_marked_words(
            [self._file.normalize(text).encode() for text in texts]
        )
        order = pc.sort_indices(words.dictionary).to_numpy()
        paths = self._lattice.segment(
            words.dictionary.take(order).cast(pa.string()).to_pylist()
        )
        if not self._byte_ids:
            paths = map(self._merge_unknown, paths)
        word_indices = order.argsort().astype(np.int32)[words.indices.to_numpy()]
        return pa.array(list(paths), pa.binary()), list_array(word_indices, n_words)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._file.unk_id(),
        )
        joined = _concat_parts(
            self._surfaces, list_array(valid_ids, ids.value_lengths())
        ).to_pylist()
        texts = (
            text.removeprefix(self._added_prefix).decode(errors="replace")
            for text in joined
        )
        return pa.array(texts, pa.string())

    def _spell(self, piece: str) -> bytes:
        """Return a piece's packed id. Unknown characters use byte fallback if the model supports it."""
        if piece in self._spelling or not self._byte_ids:
            return self._spelling.get(piece, _pack_id(self._file.unk_id()))
        return b"".join(map(self._byte_ids.get, piece.encode()))

    def _merge_unknown(self, path: bytes) -> bytes:
        ids = np.frombuffer(path, "<i4")
        return ids[
            (ids != self._file.unk_id()) | (np.diff(ids, prepend=-1) != 0)
        ].tobytes()


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect BPE by trying unigram-only n-best encoding, as the library does not expose the model type."""
    try:
        return not processor.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return True


def _split_marked_words(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each run of space markers, returning all words and the word count per text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    first_byte, second_byte, third_byte = SPACE_MARKER.encode()
    markers = np.flatnonzero(data == first_byte)
    markers = markers[
        (data[markers + 1] == second_byte) & (data[markers + 2] == third_byte)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[markers], is_boundary[markers + 3], is_boundary[text_offsets] = (
        True,
        False,
        True,
    )
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries[1:]).dictionary_encode(), np.diff(
        boundaries.searchsorted(text_offsets)
    )


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        {"proto": Path(model_path).read_bytes()}
    )


def _get_worker_model(model_bc: Broadcast) -> PieceModel:
    """Return the model, stored on the worker's broadcast value so its caches persist across tasks."""
    if "model" not in model_bc.value:
        model_bc.value["model"] = PieceModel(model_bc.value["proto"])
    return model_bc.value["model"]


def _pack_id(piece_id: int) -> bytes:
    return piece_id.to_bytes(4, "little")


def _unpack_ids(packed: pa.BinaryArray) -> pa.ListArray:
    rows = packed.to_pylist()
    return list_array(
        np.frombuffer(b"".join(rows), "<i4"), [len(row) // 4 for row in rows]
    )


def _concat_parts(parts: pa.BinaryArray, indices: pa.ListArray) -> pa.BinaryArray:
    """Concatenate the ``parts`` selected by each list in ``indices``."""
    selected = list_array(parts.take(indices.flatten()), indices.value_lengths())
    return pc.binary_join(selected, pa.scalar(b""))
