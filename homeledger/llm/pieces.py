"""SentencePiece BPE through a table of the last token of every prefix."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.chunks import ChunkEncoder, pick, portions
from homeledger.session import ship_package

BLANK = "▁"
MOST_PAIRS = 2_000_000
MOST_CHARS = 16_000_000  # of chunks kept; new ones take longer here than elsewhere


class PieceTable:
    """A BPE vocabulary with byte fallback, read from a model file's content.

    The last token of an encoded prefix is unique, and encoding a text up to the start of that token
    gives the tokens before it.  So one pass over a chunk finds the last token of every prefix: of
    the pieces that end there, it is the one that stands next to the last token before it.  Two
    tokens stand side by side when merging their joined characters gives just these two.  Walking
    back from the end of the chunk recovers the ids.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.bytes_at = library.piece_to_id("<0x00>")
        self.ids, self.score = {}, {}
        spelled = []
        for i in range(size):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                spelled.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i):
                spelled.append(b"")
            elif library.is_unknown(i):
                spelled.append(" ⁇ ".encode())
            else:
                spelled.append(piece.replace(BLANK, " ").encode())
                self.ids[piece], self.score[piece] = i, library.get_score(i)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.spelled_at = np.concatenate([[0], np.cumsum([len(x) for x in spelled])])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)

    def merged(self, text: str) -> list[str]:
        """The text after merging neighbours, best score first and leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stand(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart when they are neighbours."""
        key = (left, right)
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) > MOST_PAIRS:
                self.pairs.clear()
            known = self.pairs[key] = self.merged(left + right) == [left, right]
        return known

    def chunk_ids(self, chunk: str) -> list[int]:
        """The ids of a chunk in which blanks are already marked."""
        ending: list[list[str]] = [[] for _ in chunk]
        for end, piece in self.automaton.iter(chunk):
            ending[end].append(piece)
        last = [""]  # last[n]: the last token of the first n characters
        for end, pieces in enumerate(ending, 1):
            for piece in sorted(pieces, key=len, reverse=True):
                before = last[end - len(piece)]
                if end == len(piece) and self.merged_alone(piece) or before and (
                        before not in self.ids or self.stand(before, piece)):
                    last.append(piece)
                    break
            else:
                last.append(chunk[end - 1])  # no piece: spelled in bytes
        ids, end = [], len(chunk)
        while end:
            piece = last[end]
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes_at + b for b in reversed(piece.encode())]
            end -= len(piece)
        return ids[::-1]

    def merged_alone(self, piece: str) -> bool:
        """Whether merging the piece's own characters gives the piece."""
        return self.stand("", piece) if len(piece) == 1 else self._whole(piece)

    @functools.lru_cache(maxsize=65_536)
    def _whole(self, piece: str) -> bool:
        return self.merged(piece) == [piece]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of the ids in UTF-8, without the blank that encoding puts first."""
        text = pick(self.spelled_at, self.spelled, ids)[0].tobytes()
        return text[1:] if text[:1] == b" " else text


@functools.lru_cache(maxsize=2)
def _tools(model: bytes) -> tuple[PieceTable, ChunkEncoder]:
    table = PieceTable(model)

    def encode(chunks: list[str]):
        return (table.chunk_ids(x.replace(" ", BLANK)) for x in chunks)

    return table, ChunkEncoder(encode, lambda chunk: chunk[-1:] in (" ", BLANK), MOST_CHARS)


def encode_texts(texts: list[str], model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where those of each text end."""
    _, encode = _tools(model)
    marked = [" " + text if text else "" for text in texts]
    return encode(marked)


def piece_ids(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode every whole text with a SentencePiece BPE model, and decode the ids again.

    Returns ``doc_id, ids, decoded``.  A missing text counts as empty and has no tokens.  Characters
    outside the vocabulary become byte tokens.  ``decoded`` is the text as the model normalises it.
    Repeated rows give repeated results; columns besides ``doc_id`` and ``text`` are ignored.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        content = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, _ = _tools(content)
        for batch in (part for whole in batches for part in portions(whole, "text")):
            ids, ends = encode_texts(batch.column("text").to_pylist(), content)
            starts = np.concatenate([[0], ends])
            decoded = [table.decode(ids[a:b]) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32())),
                 pa.array(decoded, pa.binary()).cast(pa.string())], names=["doc_id", "ids", "decoded"])

    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def piece_report(docs: DataFrame, model: str | None = None) -> DataFrame:
    """What ``piece_ids`` gives per document, as ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The ids are hashed as decimals joined by commas.
    """
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return piece_ids(docs, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
