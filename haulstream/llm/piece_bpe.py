"""SentencePiece byte-pair encoding and decoding with vectorised merge rounds.

The symbols of all distinct words of a slice of text lie in one flat array. Each
round finds the best pair of every word by a segmented minimum over pair ranks,
merges it everywhere from the left, and compacts the array, until no word has a
pair that can merge. Token ids equal those of the sentencepiece library.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from haulstream.llm import text

SPACE = 0x2581  # the mark that stands for a space
NEVER = np.iinfo(np.int64).max


class PieceModel:
    """Merge tables of a BPE model file with byte fallback, no text normalisation and a space put first."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as proto

        read = proto.ModelProto.FromString(model)
        how = read.normalizer_spec
        if (
            read.trainer_spec.model_type != 2 or not read.trainer_spec.byte_fallback or how.precompiled_charsmap
            or how.remove_extra_whitespaces or not how.add_dummy_prefix or any(p.type in (4, 5) for p in read.pieces)
        ):
            raise ValueError("only BPE models with byte fallback and without text normalisation are supported")
        self.end = SentencePieceProcessor(model_proto=model).eos_id()
        pieces = {p.piece: k for k, p in enumerate(read.pieces) if p.type == 1}
        if any(chr(SPACE) in p.lstrip(chr(SPACE)) for p in pieces):
            raise ValueError("a piece goes beyond a word's end")
        self.size = len(read.pieces)
        # Symbols are the pieces, then characters that only occur within pieces, then one for all others.
        symbols = dict(pieces)
        for char in sorted({c for p in pieces for c in p} - set(pieces)):
            symbols[char] = self.size + len(symbols) - len(pieces)
        order = {score: k for k, score in enumerate(sorted({p.score for p in read.pieces}, reverse=True))}
        rank = {k: order[read.pieces[k].score] for k in pieces.values()}
        pairs, within = [], {}
        for piece, k in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, rank[k], k))
                    for part in (left, right):
                        within[part] = min(within.get(part, NEVER), rank[k])
        self.keys, self.ranks, self.merged = np.array(sorted(pairs), np.int64).T.copy()
        # A piece may merge everywhere at once if none of the pairs it then forms comes before it or ties with it.
        self.together = np.array([within.get(k, NEVER) > rank.get(k, 0) for k in range(self.size)])
        self.symbol_of = np.full(0x110000, self.size + len(symbols), np.int32)
        for char, k in symbols.items():
            if len(char) == 1:
                self.symbol_of[ord(char)] = k
        self.byte_id = np.zeros(256, np.int64)
        self.bytes_of = [b""] * self.size
        for k, p in enumerate(read.pieces):
            if p.type == 6:
                self.byte_id[int(p.piece[1:-1], 16)] = k
                self.bytes_of[k] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == 1:
                self.bytes_of[k] = p.piece.replace(chr(SPACE), " ").encode()
            elif p.type == 2:
                self.bytes_of[k] = read.trainer_spec.unk_surface.encode()
        self.piece_bytes = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.piece_starts = np.concatenate([[0], np.cumsum([len(b) for b in self.bytes_of])])

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair of symbols; a rank of ``NEVER`` if they don't merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[at] == key
        return np.where(known, self.ranks[at], NEVER), self.merged[at]


def merge_words(model: PieceModel, symbols: np.ndarray, word: np.ndarray, origin: np.ndarray) -> tuple[np.ndarray, ...]:
    """Final symbols, their words and the place of their first character, for symbols grouped by word."""
    finished = []
    ranks = np.full(len(symbols), NEVER)
    merged = np.zeros(len(symbols), np.int64)
    inner = np.flatnonzero(word[1:] == word[:-1])
    ranks[inner], merged[inner] = model.pairs(symbols[inner], symbols[inner + 1])
    while len(symbols):
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        sizes = np.diff(np.concatenate([starts, [len(word)]]))
        best = np.minimum.reduceat(ranks, starts)
        done = np.repeat(best == NEVER, sizes)
        if done.any():
            finished.append((symbols[done], word[done], origin[done]))
            symbols, word, origin, ranks, merged = (x[~done] for x in (symbols, word, origin, ranks, merged))
            best, sizes = best[best < NEVER], sizes[best < NEVER]
            if not len(symbols):
                break
        chosen = np.flatnonzero(ranks == np.repeat(best, sizes))
        # Of pairs that overlap, every second one merges; where merging one may make a better pair, only the first.
        run = np.concatenate([[True], np.diff(chosen) > 1])
        place = np.arange(len(chosen))
        chosen_word = word[chosen]
        first = np.concatenate([[True], chosen_word[1:] != chosen_word[:-1]])
        take = ((place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0) & model.together[merged[chosen]] | first
        chosen = chosen[take]
        symbols[chosen] = merged[chosen]
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        at = (np.cumsum(keep) - 1)[chosen]
        symbols, word, origin, ranks, merged = (x[keep] for x in (symbols, word, origin, ranks, merged))
        near = np.zeros(len(word), bool)
        near[at] = True
        near[at[at > 0] - 1] = True
        changed = np.flatnonzero(near)
        ranks[changed] = NEVER
        changed = changed[changed + 1 < len(word)]
        changed = changed[word[changed] == word[changed + 1]]
        ranks[changed], merged[changed] = model.pairs(symbols[changed], symbols[changed + 1])
    if not finished:
        return symbols, word, origin
    return tuple(np.concatenate(parts) for parts in zip(*finished))


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and sizes, one after the other."""
    return values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def encode_slice(model: PieceModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of some texts, one after the other with an end id each, and the number of ids of each text."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.int64)
    lengths = np.diff(np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets])
    begins = (np.cumsum(lengths) - lengths)[lengths > 0]
    points = np.insert(np.where(points == 0x20, SPACE, points), begins, SPACE)
    begins = begins + np.arange(len(begins))
    space = points == SPACE
    heads = space.copy()
    heads[1:] &= ~space[:-1]
    heads[begins] = True
    starts = np.flatnonzero(heads)
    ends = np.concatenate([starts[1:], [len(points)]]).astype(np.int64)[: len(starts)]

    power, inverse = text._power_tables(len(points) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(text.mix(points.astype(np.uint64)) * power[: len(points)])])
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    _, one, word_of = np.unique(hashes, return_index=True, return_inverse=True)

    sizes = (ends - starts)[one]
    chars = _gather(points, starts[one], sizes)
    word = np.repeat(np.arange(len(one)), sizes)
    symbols, word, origin = merge_words(model, model.symbol_of[chars].astype(np.int64), word, np.arange(len(chars)))
    order = np.argsort(origin)
    symbols, word, origin = symbols[order], word[order], origin[order]
    # A character without a piece becomes its UTF-8 bytes.
    unknown = np.flatnonzero(symbols >= model.size)
    if len(unknown):
        spelled = [chr(c).encode() for c in chars[origin[unknown]].tolist()]
        counts = np.ones(len(symbols), np.int64)
        counts[unknown] = [len(b) for b in spelled]
        word = np.repeat(word, counts)
        symbols = np.repeat(symbols, counts)
        symbols[symbols >= model.size] = model.byte_id[np.frombuffer(b"".join(spelled), np.uint8)]
    counts = np.bincount(word, minlength=len(one))
    sizes = counts[word_of]
    ids = _gather(symbols, (np.cumsum(counts) - counts)[word_of], sizes)

    total = np.concatenate([[0], np.cumsum(sizes)])
    bounds = np.searchsorted(starts, np.cumsum(lengths + (lengths > 0)))
    closes = total[bounds]
    return np.insert(ids, closes, model.end), np.diff(np.concatenate([[0], closes])) + 1


def decode_ids(model: PieceModel, ids: np.ndarray) -> str:
    """The text of one list of ids; control ids have none, and the space put first goes."""
    sizes = model.piece_starts[ids + 1] - model.piece_starts[ids]
    return _gather(model.piece_bytes, model.piece_starts[ids], sizes).tobytes().decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def loaded(model: bytes) -> PieceModel:
    return PieceModel(model)


def encode(docs: DataFrame, model_file: str, column: str = "text", keep: list[str] | None = None, read_back: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text and an end id.

    A null or empty text has the end id alone. ``model_file`` is read where this
    function is called, and travels to the tasks with them. ``keep`` names the
    columns of ``docs`` to return, all by default. With ``read_back``, ``decoded`` follows: the
    text of the ids, as ``decode`` gives it, made by the same Python worker.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: pa.Array) -> list[pa.Array]:
        made = [encode_slice(loaded(model.value), data, offsets) for _, _, data, offsets in text.text_slices(texts)]
        sizes = np.concatenate([[0], *(n for _, n in made)]).cumsum()
        values = np.concatenate([np.zeros(0, np.int64), *(ids for ids, _ in made)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(values))
        if not read_back:
            return [ids]
        return [ids, pa.array([decode_ids(loaded(model.value), values[a:b]) for a, b in zip(sizes, sizes[1:])], pa.string())]

    return text.map_text(docs, column, compute, "ids array<int>" + ", decoded string" * read_back, keep)


def decode(encoded: DataFrame, model_file: str, column: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of the ids; null ids stay null."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())
    frame = text.numbered(encoded)
    at = encoded.columns.index(column)
    schema = StructType([*frame.schema.fields, StructField("decoded", StringType())])

    def run(batches):
        for batch in text.pieces(batches):
            ids = batch.column(at)
            offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
            texts = [
                decode_ids(loaded(model.value), values[a:b]) if there else None
                for a, b, there in zip(offsets[:-1], offsets[1:], ids.is_valid().to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return frame.mapInArrow(run, schema).toDF(*encoded.columns, "decoded")
