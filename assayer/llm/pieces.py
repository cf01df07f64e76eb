"""SentencePiece encoding and decoding. The SentencePiece library is used only to read the model file."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from assayer.llm.documents import nest_documents, unnest_documents
from assayer.llm.piece_lattice import NO_PIECE, Lattice
from assayer.llm.sharing import broadcast_object
from assayer.llm.subwords import read_tokenizer_file
from assayer.llm.words import (
    to_list_array,
    chunk_slices,
    to_code_points,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    apply_text_udf,
)

MAX_RUN_LENGTH = 512

_SPACE_MARKER = "▁"
_CHARACTERS_PER_BATCH = 1 << 17
_IDS_PER_BATCH = 1 << 20
_NORMALIZATION_PROBE = " ﬁ  a\n"


def _is_bpe_model(model: bytes) -> bool:
    """Return whether the model is BPE, detected by the library's lack of n-best encoding for BPE models."""
    try:
        return not SentencePieceProcessor(model_proto=model).nbest_encode_as_ids("a", 2)
    except (RuntimeError, ValueError):
        return True


@dataclass(frozen=True)
class PieceCodec:
    """A vocabulary with byte fallback: its search lattice and its byte-to-id and id-to-bytes lookup tables."""

    lattice: Lattice
    byte_ids: np.ndarray
    spellings: pa.Array

    @classmethod
    def from_model(cls, model: bytes) -> "PieceCodec":
        """Load a lossless model, which must have byte fallback, a dummy prefix and no normalization."""
        processor = SentencePieceProcessor(model_proto=model)
        all_ids = list(range(len(processor)))
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        normalized = processor.normalize(_NORMALIZATION_PROBE).replace(
            _SPACE_MARKER, " "
        )
        if (
            not all(processor.is_byte(byte_ids))
            or normalized != " " + _NORMALIZATION_PROBE
        ):
            raise ValueError(
                "The model must have byte fallback and a dummy prefix, and must not normalize texts."
            )
        special_masks = [
            predicate(all_ids)
            for predicate in (
                processor.is_byte,
                processor.is_control,
                processor.is_unknown,
            )
        ]
        entries = zip(
            all_ids, processor.id_to_piece(all_ids), *special_masks, strict=True
        )
        ids = {
            piece.replace(_SPACE_MARKER, " "): piece_id
            for piece_id, piece, *special_flags in entries
            if not any(special_flags)
        }
        bytes_by_id = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        lattice = Lattice(ids, processor.get_score(all_ids), _is_bpe_model(model))
        return cls(
            lattice,
            np.array(byte_ids, np.int32),
            pa.array([bytes_by_id.get(piece_id, b"") for piece_id in all_ids]),
        )

    def _runs(
        self, code_points: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of runs within words that segment independently, as no piece spans two."""
        is_run_start = np.append(True, ~self.lattice.may_join(code_points))
        is_run_start[word_offsets[:-1]] = True
        lengths = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        starts = np.flatnonzero(
            concat_ranges(np.zeros_like(lengths), lengths) % MAX_RUN_LENGTH == 0
        )
        return starts, np.diff(starts, append=len(is_run_start))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        code_points = to_code_points(words.to_numpy(zero_copy_only=False))
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        starts, lengths = self._runs(code_points, word_offsets)
        is_piece_end = np.zeros(len(code_points), bool)
        piece_ids = np.zeros(len(code_points), np.int32)
        for length in np.flatnonzero(np.bincount(lengths)):
            same_length_starts = starts[lengths == length]
            for batch in np.array_split(
                same_length_starts,
                len(same_length_starts) * length // _CHARACTERS_PER_BATCH + 1,
            ):
                positions = batch[:, None] + np.arange(length)
                is_piece_end[positions], piece_ids[positions] = self.lattice.segment(
                    code_points[positions]
                )
        counts = is_piece_end.astype(np.int64)
        is_unknown = is_piece_end & (piece_ids == NO_PIECE)
        counts[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_unknown], side="right"
        )
        ids = np.repeat(piece_ids, counts)
        fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == NO_PIECE] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return to_list_array(ids, lengths_to_offsets(counts)[word_offsets])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of ids. Each distinct word, including its leading spaces, is segmented once."""
        texts = texts.cast(pa.string())
        data, offsets = flatten_strings(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
            )
        )
        is_space = data == ord(" ")
        is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        ids = np.zeros(0, np.int32)
        word_offsets = np.zeros(1, int)
        if len(data):
            words = pa.StringArray.from_buffers(
                len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
            )
            words = words.dictionary_encode()
            ids, word_offsets = flatten_lists(
                self._word_ids(words.dictionary).take(words.indices)
            )
        text_offsets = pa.array(
            word_offsets[np.searchsorted(bounds, offsets)], pa.int32()
        )
        return pa.ListArray.from_arrays(text_offsets, ids, mask=texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        texts = []
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        for chunk in chunk_slices(lengths, _IDS_PER_BATCH):
            ids = id_lists[chunk].flatten().fill_null(NO_PIECE).to_numpy()
            piece_bytes = self.spellings.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
            ).fill_null(b"")
            joined = pc.binary_join(
                to_list_array(piece_bytes, lengths_to_offsets(lengths[chunk])), b""
            )
            texts += [
                text.decode(errors="replace").removeprefix(" ")
                for text in joined.to_pylist()
            ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def load_codec(spark: SparkSession, model_path: str) -> Broadcast:
    """Read a SentencePiece model file and broadcast its `PieceCodec`."""
    return broadcast_object(
        spark, PieceCodec.from_model(read_tokenizer_file(spark, model_path))
    )


def encode_pieces(docs: DataFrame, codec: Broadcast) -> DataFrame:
    """Add an `ids` column that encodes each row's full text and round-trips exactly through `decode_pieces`.

    A null text yields null and an empty text yields no ids. Ties go to the path with the longer last piece.
    The ids differ from the SentencePiece library's in two cases: U+2581 is preserved as bytes instead of being
    converted to a space, and a run of more than `MAX_RUN_LENGTH` characters with no safe split point is segmented
    in chunks of that length. Document ids are not used. Empty input produces an empty result.
    """
    return docs.withColumn(
        "ids",
        apply_text_udf(
            lambda texts: codec.value.encode(texts), col("text"), "array<int>"
        ),
    )


def decode_pieces(encoded: DataFrame, codec: Broadcast) -> DataFrame:
    """Add a `text` column decoded from each row's `ids`.

    A null list yields null and an empty list yields an empty string. Null, unknown and control ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    return encoded.withColumn("text", arrow_udf(decode, "string")("ids"))


def encode_and_decode(docs: DataFrame, codec: Broadcast) -> DataFrame:
    """Like `encode_pieces`, but also add the `decoded` text, computed in the same Python worker, to audit the ids."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["ids", "decoded"]
        )

    result = apply_text_udf(
        round_trip, col("row.text"), "struct<ids: array<int>, decoded: string>"
    )
    return unnest_documents(
        nest_documents(docs).withColumn("both", result),
        ids=col("both.ids"),
        decoded=col("both.decoded"),
    )
