"""Byte-level BPE encoding and decoding for DataFrames. Neither operation requires a shuffle."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.batches import Columns, add_columns, list_column
from lotwise.llm.bpe import Encoder, encoder_for
from lotwise.llm.tables import text_or_empty

_DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
_MAX_RANK_FILE_BYTES = 32 << 20


@dataclass(frozen=True)
class Tokenizer:
    rank_file: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Tokenizer:
        """Read and broadcast a local rank file. Defaults to the 50k vocabulary in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_RANKS), "rb"
        ) as file:
            ranks = file.read(_MAX_RANK_FILE_BYTES + 1)
        if len(ranks) > _MAX_RANK_FILE_BYTES:
            raise ValueError(
                f"a rank file may have at most {_MAX_RANK_FILE_BYTES} bytes"
            )
        return cls(spark.sparkContext.broadcast(ranks))

    @property
    def encoder(self) -> Encoder:
        return encoder_for(self.rank_file.value)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``token_ids``. Special-token strings are encoded as ordinary text.

        Null or empty text produces no ids, and runtime is linear in text length. All rows, including duplicates,
        and all other columns are preserved. An existing ``token_ids`` column is overwritten.
        """
        return add_columns(
            docs, [text_or_empty()], self._encode, "token_ids array<int>", drop=["text"]
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column, overwriting it if it exists.

        Null lists, null ids and out-of-vocabulary ids produce no bytes.
        """
        return add_columns(
            encoded, [F.col("token_ids")], self._decode, "decoded binary"
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run ``encode`` and ``decode`` in a single pass, using one Python worker per task instead of two."""
        return add_columns(
            docs,
            [text_or_empty()],
            self._round_trip,
            "token_ids array<int>, decoded binary",
            ["text"],
        )

    def _round_trip(self, texts: pa.Array) -> Columns:
        (ids,) = self._encode(texts)
        return [ids, *self._decode(ids)]

    def _encode(self, texts: pa.Array) -> Columns:
        encoded = list(map(self.encoder.encode, texts.to_pylist()))
        return [
            list_column(
                np.frombuffer(b"".join(encoded), np.int32),
                [len(ids) for ids in encoded],
            )
        ]

    def _decode(self, id_lists: pa.ListArray) -> Columns:
        vocab = self.encoder.spellings
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = vocab.take(
            np.where((ids >= 0) & (ids < len(vocab)), ids, len(vocab) - 1)
        )
        # Token bytes are now contiguous, so each document is the buffer slice from its first token to its last.
        _, offsets, data = token_bytes.buffers()
        first_token_indices = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        doc_offsets = pa.py_buffer(
            np.frombuffer(offsets, np.int32)[first_token_indices]
        )
        return [
            pa.Array.from_buffers(pa.binary(), len(id_lists), [None, doc_offsets, data])
        ]
