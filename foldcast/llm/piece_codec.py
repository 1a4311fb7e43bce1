"""SentencePiece encoding and decoding of full texts, without a shuffle."""

from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from foldcast.llm.arrays import run_start_mask, sizes_to_offsets
from foldcast.llm.fragments import FragmentProcessor
from foldcast.llm.piece_model import SPACE_MARK, PieceModel, Segmenter
from foldcast.llm.texts import apply_text_kernel


def with_piece_ids(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with each text's piece ids from `Segmenter`, without BOS or EOS tokens.

    The `sentencepiece` library is used only for text normalisation. A null or empty text has no ids. Ties between
    unigram paths go to the one with the longer last piece. Each row is encoded independently of its id, and empty
    input gives empty output. Long texts are never truncated.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(PieceEncoder(model))
    return apply_text_kernel(
        docs, lambda texts: [encoder_bc.value.encode(texts)], "ids array<int>"
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Return a column expression that decodes an array of piece ids to text. A null array decodes to null.

    Control pieces and null or out-of-vocabulary ids are skipped. Byte pieces that are invalid UTF-8 decode to U+FFFD.
    """
    # The "_" prefix distinguishes a normal piece's leading space, which is stripped at the start of the text,
    # from a space in a byte or unknown piece.
    hex_pieces = (
        "_" * (model.adds_space and text.startswith(SPACE_MARK)) + surface.hex()
        for text, surface in zip(model.texts, model.surfaces())
    )
    lookup_table = F.split(F.lit(",".join(hex_pieces)), ",")
    marked_hex = F.array_join(
        F.transform(ids, lambda piece_id: F.get(lookup_table, piece_id)), ""
    )
    hex_digits = F.replace(
        F.replace(F.concat(F.lit("__"), marked_hex), F.lit("___20")), F.lit("_")
    )
    return F.make_valid_utf8(F.unhex(hex_digits).cast("string"))


class PieceEncoder:
    """Broadcastable SentencePiece encoder. Each worker builds its automaton lazily on first use."""

    def __init__(self, model: PieceModel):
        self._model = model

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        normalised = pa.array(
            map(self._normaliser.normalize, texts.to_pylist()), pa.binary()
        )
        ids, offsets = self._fragments.ids(normalised)
        # Collapse consecutive unknown characters into one piece, even across fragment boundaries.
        keep_mask = np.append(
            (ids != self._segmenter.unknown_id) | run_start_mask(ids), True
        )
        keep_mask[offsets] = True
        if not keep_mask.all():
            ids = ids[keep_mask[:-1]]
            offsets = sizes_to_offsets(keep_mask)[offsets]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.file)

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self._model)

    @cached_property
    def _fragments(self) -> FragmentProcessor:
        return FragmentProcessor(
            self._segmenter.find_cuts, self._encode_fragments, pa.binary()
        )

    def _encode_fragments(self, fragments: list[str]) -> list[bytes]:
        return [
            array("I", ids).tobytes() for ids in map(self._segmenter.encode, fragments)
        ]
