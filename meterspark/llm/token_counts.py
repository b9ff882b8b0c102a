"""Token counts of whole texts under a byte-pair vocabulary, without making the tokens.

Each text is cut where no merge can cross: before every run of spaces.  Within a piece
the adjacent pair with the lowest rank is merged again and again; pairs wait in a heap and
the symbols form a linked list, so a long piece costs n log n.  The count is the initial
symbols (characters; one per UTF-8 byte for a character that the vocabulary lacks) minus
the merges.  Pieces repeat a lot, so each Python worker remembers counts in a table of
bounded size.

Edge cases: a NULL or empty text has no tokens.  Rows are independent of each other, so
repeated rows give repeated results; other columns are kept as they are.
"""

from __future__ import annotations

import heapq
import os
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.llm.words import once_per_worker, small_batches
from meterspark.sources.tables import read_table

SPACE = "▁"
#: Pieces remembered by each Python worker, and the longest one that is.
REMEMBERED, LONGEST_REMEMBERED = 800_000, 48


def read_ranks(model_file: str) -> dict[str, int]:
    """Merge rank of every ordinary entry of a SentencePiece byte-pair model; low merges first."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    entries = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return {model.id_to_piece(i): -int(model.get_score(i)) for i in entries}


def count_piece(piece: str, ranks: dict[str, int]) -> int:
    """Symbols left of ``piece`` when no adjacent pair can be merged any more."""
    symbols: list[str | None] = list(piece)
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = []
    for i in range(n - 1):
        if (rank := ranks.get(piece[i : i + 2])) is not None:
            heap.append((rank, i, piece[i : i + 2]))
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, joined = heapq.heappop(heap)
        j = after[i]
        if symbols[i] is None or j >= n or len(symbols[i]) + len(symbols[j]) != len(joined) or symbols[i] + symbols[j] != joined:
            continue  # a neighbour was merged since this pair was noted
        symbols[i], symbols[j] = joined, None
        k = after[i] = after[j]
        merges += 1
        if k < n:
            before[k] = i
            if (rank := ranks.get(joined + symbols[k])) is not None:
                heapq.heappush(heap, (rank, i, joined + symbols[k]))
        if (h := before[i]) >= 0 and (rank := ranks.get(symbols[h] + joined)) is not None:
            heapq.heappush(heap, (rank, h, symbols[h] + joined))
    return n - merges + sum(len(c.encode()) - 1 for c in piece if c not in ranks)


class Counts:
    """Token counts of texts, remembering those of the pieces seen so far."""

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        self.known: dict[str, int] = {}

    def _of_word(self, word: str) -> int:
        n = count_piece(SPACE + word, self.ranks)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = n
        return n

    def of_text(self, text: str) -> int:
        if not text:
            return 0
        # The text gets a space in front; a run of spaces belongs to the word behind it.
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = [piece[1:] for piece in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]
        else:
            words = text.split(" ")
        counts = list(map(self.known.get, words))
        if None in counts:
            counts = [self._of_word(word) if n is None else n for word, n in zip(words, counts)]
        return sum(counts)


def count_tokens(docs: DataFrame, ranks: dict[str, int], text_col: str = "text", to: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text_col`` in a new column ``to``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary, a few MB
    key = uuid.uuid4().hex
    small_batches(docs.sparkSession)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = once_per_worker(key, lambda: Counts(shared.value))
        return pa.array([counts.of_text(t.as_py() or "") for t in texts], pa.int64())

    return docs.withColumn(to, count(F.col(text_col)))


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    ranks = read_ranks(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return count_tokens(docs, ranks).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
