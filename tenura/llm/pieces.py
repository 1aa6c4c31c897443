"""SentencePiece encoding and decoding using a prefix table, with output identical to the library's.

Both are narrow transformations, so neither triggers a shuffle. The model file is read on the driver
and sent to executors in the task closure.
"""

from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tenura.errors import UnsupportedFormatError
from tenura.llm.frames import select_id_and_text, ship_library
from tenura.llm.prefix_table import PrefixTable
from tenura.llm.ragged import Ragged, lengths_to_offsets
from tenura.llm.words import SPACE, split_before, distinct_words, iter_text_chunks

PieceType = ModelProto.SentencePiece
SPACE_MARK = "▁"
ENCODE_BATCH_BYTES = 4 << 20
DECODE_BATCH_BYTES = 1 << 18
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _validate_model(model: ModelProto, pieces: dict[str, int]) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    requirements = {
        "merges (BPE)": trainer.model_type == TrainerSpec.BPE,
        "byte fallback": trainer.byte_fallback,
        "no normalisation": not (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        ),
        "a leading space mark": normalizer.add_dummy_prefix
        and not trainer.treat_whitespace_as_suffix,
        "only learnt pieces": not {PieceType.USER_DEFINED, PieceType.UNUSED}
        & {piece.type for piece in model.pieces},
        "pieces within words": all(" " not in piece.lstrip(" ") for piece in pieces),
        "a piece for each character of a piece": set("".join(pieces)) <= pieces.keys(),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise UnsupportedFormatError(
            f"the SentencePiece model must have {', '.join(unmet)}"
        )


def _decode_utf8(content: Ragged) -> pa.Array:
    """Decode each row of bytes as UTF-8, replacing each invalid byte with U+FFFD."""
    rows = content.to_binary()
    try:
        return rows.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (row.decode(errors="surrogateescape") for row in rows.tolist())
        return pa.array([text.translate(INVALID_BYTE_REPLACEMENTS) for text in escaped])


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, model_file: bytes) -> None:
        model = ModelProto.FromString(model_file)
        texts = [piece.piece.replace(SPACE_MARK, " ") for piece in model.pieces]
        piece_types = np.array([piece.type for piece in model.pieces])
        self._ids = {
            texts[piece_id]: piece_id
            for piece_id in np.flatnonzero(piece_types == PieceType.NORMAL).tolist()
        }
        _validate_model(model, self._ids)
        self.size = len(texts)
        self.end_id = model.trainer_spec.eos_id
        self.begins_word = np.array([text.startswith(" ") for text in texts])
        self._ranks = np.unique(
            [-piece.score for piece in model.pieces], return_inverse=True
        )[1].tolist()
        self._is_control = piece_types == PieceType.CONTROL

        surfaces = [text.encode() for text in texts]
        surfaces[model.trainer_spec.unk_id] = model.trainer_spec.unk_surface.encode()
        self._byte_ids = np.zeros(256, np.int32)
        for piece_id in np.flatnonzero(piece_types == PieceType.BYTE):
            byte = int(texts[piece_id].strip("<>"), 16)
            self._byte_ids[byte], surfaces[piece_id] = piece_id, bytes([byte])
        # The second half of the table is for a text's first piece and omits the leading space added by encoding.
        stripped = [
            surface[1:] if has_space else surface
            for surface, has_space in zip(surfaces, self.begins_word)
        ]
        self._surfaces = Ragged.of_texts(pa.array(surfaces + stripped))

    @cached_property
    def _table(self) -> PrefixTable:
        return PrefixTable(
            self._ids,
            {piece: self._ranks[piece_id] for piece, piece_id in self._ids.items()},
        )

    def spell(self, words: Ragged) -> Ragged:
        """Encode each row of valid UTF-8 to piece ids, without preprocessing."""
        chunks = [
            self._spell(words.slice(*span))
            for span in words.portions(DECODE_BATCH_BYTES)
        ]
        return Ragged.concat(chunks or [self._spell(words)])

    def _spell(self, words: Ragged) -> Ragged:
        char_starts = np.flatnonzero(words.values & 0xC0 != 0x80)
        code_points = np.frombuffer(
            words.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        pieces = self._table.encode(
            Ragged(code_points, np.searchsorted(char_starts, words.offsets))
        )
        ids_by_byte = np.full(len(words.values), -1, np.int32)
        ids_by_byte[char_starts] = pieces
        if (is_unknown := pieces == self._table.nothing).any():
            needs_fallback = np.repeat(
                is_unknown, np.diff(char_starts, append=len(ids_by_byte))
            )
            ids_by_byte[needs_fallback] = self._byte_ids[words.values[needs_fallback]]
        piece_positions = np.flatnonzero(ids_by_byte >= 0)
        return Ragged(
            ids_by_byte[piece_positions],
            np.searchsorted(piece_positions, words.offsets),
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode texts to piece ids. Pieces never cross word boundaries, so each distinct word is encoded once."""
        unescaped = Ragged.of_texts(
            pc.replace_substring(texts.to_binary(), SPACE_MARK, " ")
        )
        is_nonempty = unescaped.lengths > 0
        content = np.insert(
            unescaped.values, unescaped.offsets[:-1][is_nonempty], SPACE
        )
        is_space = content == SPACE
        prefixed = Ragged(content, lengths_to_offsets(unescaped.lengths + is_nonempty))
        words, word_offsets = split_before(prefixed, is_space & ~np.roll(is_space, 1))
        unique_words, inverse = distinct_words(words)
        return self.spell(unique_words).take(inverse).joined(word_offsets)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids to text. Control ids (BOS and EOS) produce no output."""
        is_control = self._is_control[ids.values]
        content_idx = np.flatnonzero(~is_control)
        surface_ids = ids.values[content_idx]
        starts = np.searchsorted(content_idx, ids.offsets)
        surface_ids[starts[:-1][np.diff(starts) > 0]] += self.size
        # A multi-byte character cannot span a control id, so decode the runs between control ids separately.
        runs, offsets = split_before(ids, is_control)
        texts = _decode_utf8(
            self._surfaces.take(surface_ids).joined(
                np.searchsorted(content_idx, runs.offsets)
            )
        )
        return Ragged.of_texts(texts).joined(offsets).to_binary().cast(pa.string())


@lru_cache(maxsize=2)
def piece_codec(model_file: bytes) -> PieceCodec:
    """Return the codec for a serialized model, cached per process."""
    return PieceCodec(model_file)


def read_piece_model(path: str) -> bytes:
    """Read and validate a model file, so that an unsupported model fails on the driver instead of in a task."""
    model_file = Path(path).read_bytes()
    piece_codec(model_file)
    return model_file


def encode_pieces(
    docs_df: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Encode each document to a (doc_id, ids) row, without BOS or EOS ids.

    With `round_trip`, a `decoded` column holds the text decoded from the ids. Texts are never
    truncated. Null and empty texts produce no ids, and invalid UTF-8 bytes are treated as U+FFFD.
    Null and duplicate document ids are preserved, and other columns are ignored.
    """
    ship_library(docs_df.sparkSession)
    model_file = read_piece_model(model_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_file)
        for rows, texts in iter_text_chunks(batches, ENCODE_BATCH_BYTES):
            encoded = codec.encode(texts)
            for start, end in encoded.portions(DECODE_BATCH_BYTES):
                ids = encoded.slice(start, end)
                decoded = {"decoded": codec.decode(ids)} if round_trip else {}
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"][start:end],
                        "ids": ids.to_lists(),
                        **decoded,
                    }
                )

    texts_df = select_id_and_text(docs_df).withColumn("text", F.make_valid_utf8("text"))
    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return texts_df.mapInArrow(encode_partition, schema)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each (doc_id, ids) row to a (doc_id, text) row.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    ship_library(encoded_df.sparkSession)
    model_file = read_piece_model(model_path)
    vocab_size = piece_codec(model_file).size

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = Ragged.of_lists(batch["ids"])
            for start, end in ids.portions(DECODE_BATCH_BYTES):
                texts = piece_codec(model_file).decode(ids.slice(start, end))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:end], "text": texts}
                )

    valid_ids = F.filter(
        "ids", lambda piece_id: piece_id.between(0, vocab_size - 1)
    ).cast("array<int>")
    ids_df = encoded_df.select(F.col("doc_id").cast("long"), valid_ids.alias("ids"))
    return ids_df.mapInArrow(decode_partition, "doc_id long, text string")
