"""Near-duplicate classes by consistent weighted sampling.

A text is a weighted set of shingles of five words: term frequency times an
inverse document frequency. Consistent weighted sampling picks one shingle in
each of 64 bins so that two texts pick the same with a probability of their
weighted Jaccard similarity. A second sketch does the same for the plain one.
Four picks make a band; texts that agree in a band of either sketch are candidates. Candidates are compared shingle by shingle, and links of at
least the wanted similarity are joined to classes.

Equal texts are one node all the way, so copies cost nothing but their row.
Among the candidates of a band, the pairs that hold them together best are
compared first (two spanning forests over the sketches): a family of n similar
texts costs a multiple of n comparisons, not n squared. Then all candidates that
are still in different classes are compared inside their blocks, which return no
more links than they have members, so none is left out and no pairs are written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm.batches import bound_batches, spare_name, texts_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BINS = 64
BAND_ROWS = 4
#: Shingles in this share of all documents or more get a lower weight, never under LEAST_WEIGHT; all rarer ones weigh 1.
COMMON_SHARE = 0.005
LEAST_WEIGHT = 0.3
#: Cells in each row of the table in which shingles are counted, and cells that are added up together.
CELLS = 2**20
PART_CELLS = 2**11
#: Shingles counted or remembered together, shingles sketched together, and members of a band's bucket compared together.
COUNTED_SHINGLES = 2_000_000
SKETCHED_SHINGLES = 100_000
BUCKET_ROWS = 1_000
#: Sketches of candidates must agree in this share of the bins: similar texts fall below it once in a thousand times.
SKETCH_SIMILARITY = 0.62
FORESTS = 2
#: Pairs passed on together, and the sides of a block on which a bucket's members stand.
PAIR_ROWS = 100_000
MAIN_COLUMN, OUTSIDE_COLUMN, OUTSIDE_ROW = range(3)
MEMO_WORDS = 500_000

_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

#: What a word's hash is multiplied by at each place of a shingle, so that the order of words counts.
_PLACES = [np.uint64(pow(int(_MIX[0]), i + 1, 2**64)) for i in range(SHINGLE_WORDS)]


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = x + np.uint64((salt + 1) * int(_MIX[0]) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray, salt: int) -> np.ndarray:
    return ((mixed(x, salt) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


class WordHashes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


_hashes = WordHashes()


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a text's shingles in order, and how often each occurs.
    A text of fewer words is one shingle; one without words has none."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    found = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    rolled = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        rolled += _PLACES[i] * found[i:len(words) - size + 1 + i]
    ordered = np.sort(mixed(rolled))
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    return ordered[first], np.diff(np.r_[first, len(ordered)])


def _cells(found: np.ndarray) -> np.ndarray:
    """The cell of each shingle in both rows of the table of counts."""
    spread = mixed(found, 10)
    return np.stack([spread % np.uint64(CELLS), (spread >> np.uint64(32)) % np.uint64(CELLS)]).astype(np.int64)


class ShingleWeights:
    """Inverse document frequencies of the common shingles, looked up by their cells; all others weigh 1."""

    def __init__(self, shares: np.ndarray):
        weights = np.log(np.clip(shares, COMMON_SHARE, 1)) / np.log(COMMON_SHARE)
        self.weights = np.maximum(weights, LEAST_WEIGHT).astype(np.float32)

    def of(self, found: np.ndarray) -> np.ndarray:
        # Rare shingles may share one cell with a common one, but hardly both.
        first, second = _cells(found)
        return np.maximum(self.weights[0][first], self.weights[1][second]).astype(np.float64)


def count_shingles(documents: DataFrame) -> ShingleWeights:
    """Weights from the document frequencies of common shingles, over all rows.

    The frequencies are counted in a count-min sketch: a table of two rows of
    ``CELLS`` cells, whatever the size of the corpus. The tables of all tasks are
    added up, so weights do not depend on how the documents are partitioned."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, size, rows = np.zeros((2, CELLS), np.int64), [], 0, 0

        def add() -> None:
            for own, cells in zip(counts, _cells(np.concatenate(held))):
                own += np.bincount(cells, minlength=CELLS)

        for batch in batches:
            for text in texts_of(batch.column(0)):
                held.append(shingles(text)[0])
                size, rows = size + len(held[-1]), rows + 1
                if size >= COUNTED_SHINGLES:
                    add()
                    held, size = [], 0
        if held:
            add()
        if rows:
            parts = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in counts.astype("<i4").reshape(-1, PART_CELLS)]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(range(len(parts)), pa.int32()), "n": pa.array([rows] * len(parts), pa.int64()),
                "counts": pa.array(parts, pa.binary())})

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        rows: dict[int, int] = {}
        for batch in batches:
            for part, n, packed in zip(*(column.to_pylist() for column in batch.columns)):
                counts = np.frombuffer(pa.decompress(packed, 4 * PART_CELLS, "zstd"), "<i4")
                sums[part], rows[part] = sums.get(part, 0) + counts.astype(np.int64), rows.get(part, 0) + n
        for part, counts in sums.items():
            own = counts - np.median(counts)  # the rare shingles that fall into every cell
            common = np.flatnonzero((own > 2) & (own >= COMMON_SHARE * rows[part]))
            yield pa.RecordBatch.from_pydict({
                "cell": pa.array(part * PART_CELLS + common, pa.int64()), "share": pa.array(own[common] / rows[part], pa.float64())})

    tables = documents.select("text").mapInArrow(counted, "part int, n long, counts binary")
    found = tables.repartition("part").mapInArrow(summed, "cell long, share double").toPandas()  # at most 2 * CELLS rows
    shares = np.zeros(2 * CELLS)
    shares[found["cell"].to_numpy(np.int64)] = found["share"].to_numpy(float)
    return ShingleWeights(shares.reshape(2, CELLS))


#: For each bin, the order in which it borrows from others while it is empty.
_BORROW = np.array([np.r_[i, np.random.default_rng(i).permutation(np.delete(np.arange(BINS), i))] for i in range(BINS)])


def sketches(found: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Two sketches for each text: of its weighted shingles and of the plain set, one for each measure of ``similarity``.

    ``owner`` is the text (from 0) of each shingle; every text has one at least. A
    sketch holds one sampled shingle for each bin, as a hash of the shingle and
    its weight level. A shingle belongs to one bin, where the samples are improved
    consistent weighted samples; an empty bin takes the pick of another one."""
    r = -np.log(_uniform(found, 1) * _uniform(found, 2))
    c = np.log(-np.log(_uniform(found, 3) * _uniform(found, 4)))
    beta = _uniform(found, 5)
    place, made = owner * BINS + (mixed(found, 6) % np.uint64(BINS)).astype(np.int64), []
    for size in (np.log(weights), np.zeros(len(found))):
        level = np.floor(size / r + beta)
        rank = c - r * (level - beta) - r
        least = np.full(texts * BINS, np.inf)
        np.minimum.at(least, place, rank)
        best = np.flatnonzero(rank == least[place])
        picked = np.full(texts * BINS, -1)
        picked[place[best]] = best
        picked = picked.reshape(texts, BINS)
        lender = _BORROW[np.arange(BINS), (picked >= 0)[:, _BORROW].argmax(axis=2)]
        picked = np.take_along_axis(picked, lender, axis=1)
        made.append(mixed(found[picked] ^ mixed(level[picked].astype(np.int64).view(np.uint64), 7), 8))
    return np.stack(made, axis=1)


def bands(picks: np.ndarray) -> np.ndarray:
    """A key for each band of the picks on the last axis."""
    keys = np.arange(BINS // BAND_ROWS, dtype=np.uint64)
    rows = picks.reshape(*picks.shape[:-1], -1, BAND_ROWS)
    for i in range(BAND_ROWS):
        keys = mixed(keys + rows[..., i])
    return keys.view(np.int64)


def agreement(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many bins the codes of ``x`` (rows) and ``y`` (columns) agree, by the measure that finds them more alike."""
    x, y = (np.ascontiguousarray(codes.reshape(-1, 2, BINS).transpose(2, 1, 0)) for codes in (x, y))
    alike = np.zeros((2, x.shape[2], y.shape[2]), np.uint8)
    for a, b in zip(x, y):
        alike += (a[:, :, None] == b[:, None, :]).view(np.uint8)
    return alike.max(axis=0)


def similarity(a: tuple, b: tuple) -> float:
    """The larger of the weighted and the plain Jaccard similarity of two texts,
    each given as sorted shingles and weights. A very common passage weighs
    little; the plain measure keeps that from parting texts that share it."""
    (x, v), (y, w) = a, b
    if not len(x) or not len(y):
        return 0.0
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    shared = y[at] == x
    common = np.minimum(v[shared], w[at[shared]]).sum()
    plain = np.count_nonzero(shared)
    return max(common / (v.sum() + w.sum() - common), plain / (len(x) + len(y) - plain))


def spanning_pairs(codes: np.ndarray) -> np.ndarray:
    """The pairs of rows that hold a bucket together best: spanning forests of the
    largest sketch similarities, each without the pairs of those before."""
    n = len(codes)
    alike = agreement(codes, codes)
    alike[alike < SKETCH_SIMILARITY * BINS] = 0
    np.fill_diagonal(alike, 0)
    pairs = []
    for _ in range(FORESTS):
        tree = np.arange(n)
        while True:
            outside = np.where(tree[:, None] != tree, alike, 0)
            best = outside.argmax(axis=1)
            value = outside[np.arange(n), best]
            # For each tree its best way out, ties to the first row.
            order = np.lexsort((np.arange(n), -value, tree))
            heads = order[np.r_[True, tree[order][1:] != tree[order][:-1]]]
            heads = heads[value[heads] > 0]
            if not len(heads):
                break
            for i in heads:
                j = best[i]
                if tree[i] != tree[j]:
                    pairs.append((i, j))
                    tree[tree == max(tree[i], tree[j])] = min(tree[i], tree[j])
                    alike[i, j] = alike[j, i] = 0
        if n == 2:
            break
    return np.array(pairs, np.int64).reshape(-1, 2)


def _sketches(documents: DataFrame, weights) -> DataFrame:
    """``node`` (a digest of the text), ``doc_id``, band keys and one byte of each pick; no bands without words.

    The bands of both sketches share their keys, so a text with equal sketches has each band once."""

    def of_group(group: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list, list]:
        filled = [i for i, found in enumerate(group) if len(found)]
        keys, codes = [[]] * len(group), [b""] * len(group)
        if filled:
            found = np.concatenate(group)
            owner = np.repeat(np.arange(len(filled)), [len(group[i]) for i in filled])
            picks = sketches(found, np.concatenate(counts) * weights.value.of(found), owner, len(filled))
            for i, own, packed in zip(filled, bands(picks).reshape(len(filled), -1), picks.astype(np.uint8)):
                keys[i], codes[i] = own, packed.tobytes()
        return keys, codes

    @F.arrow_udf("bands array<long>, codes binary")
    def sketched(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            keys, codes, group, size = [], [], [], 0
            texts = texts_of(column)
            for i, text in enumerate(texts, 1):
                group.append(shingles(text))
                size += len(group[-1][0])
                if size >= SKETCHED_SHINGLES or i == len(texts):
                    made = of_group(*map(list, zip(*group)))
                    keys, codes, group, size = keys + made[0], codes + made[1], [], 0
            yield pa.StructArray.from_arrays([pa.array(keys, pa.list_(pa.int64())), pa.array(codes, pa.binary())],
                                             ["bands", "codes"])

    made = documents.select("doc_id", _node(F.col("text")).alias("node"), sketched("text").alias("made"))
    return made.select("doc_id", "node", F.array_distinct("made.bands").alias("bands"), "made.codes")


def _node(text):
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _id(doc_id):
    """The id, with a number for null, so that it can be joined on."""
    return F.coalesce(doc_id, F.lit(-(2**63)))


def _bucket_pairs(texts: DataFrame) -> DataFrame:
    """Candidate pairs ``a, b`` that hold the texts of each band's buckets together, each once."""
    members = texts.select("node", "codes", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    # Large buckets are dealt out to parts; ``_crossing_pairs`` finds what should join them.
    part = F.pmod(F.xxhash64("key", "node"), F.ceil(F.col("size") / BUCKET_ROWS))
    members = members.join(shared, "key").select("key", part.alias("part"), "node", "codes")
    return _pairs_within(members, ["key", "part"], lambda group, codes: spanning_pairs(codes).T)


CELL = ["key", "row", "column"]


def _crossing_members(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of each block that have a candidate there in another component (``root``), with their codes.

    In each bucket, the members outside its largest component meet all members.
    Both sides are dealt out to blocks, and every pair of blocks (``key, row, column``) is a group of its own."""
    members = texts.join(roots, "node", "left").select(
        "node", "codes", F.coalesce("root", "node").alias("root"), F.explode("bands").alias("key"))
    buckets = (members.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("key").agg(F.sum("n").alias("size"), F.max(F.struct("n", "root")).alias("main")).where("size > main.n"))
    place, outside = F.xxhash64("node"), F.col("root") != F.col("main.root")
    high, wide = F.ceil((F.col("size") - F.col("main.n")) / BUCKET_ROWS), F.ceil(F.col("size") / BUCKET_ROWS)

    def cell(row: Column, column: Column, side: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"), side.alias("side"))

    own = F.transform(F.sequence(F.lit(0), wide - 1), lambda i: cell(F.pmod(place, high), i, F.lit(OUTSIDE_ROW)))
    met = F.transform(F.sequence(F.lit(0), high - 1),
                      lambda i: cell(i, F.pmod(place, wide), F.when(outside, OUTSIDE_COLUMN).otherwise(MAIN_COLUMN)))
    cells = F.explode(F.when(outside, F.concat(own, met)).otherwise(met))
    members = members.join(buckets, "key").select("key", "node", "codes", "root", cells.alias("cell"))

    def crossing(group: pa.Table) -> Iterator[pa.RecordBatch]:
        i, j = _crossing(group, _codes(group))
        yield from group.take(pa.array(np.unique(np.r_[i, j]))).combine_chunks().to_batches()

    members = members.select("key", "cell.*", "node", "codes", "root")
    return _groupwise(members, CELL, crossing, members.schema)


def _codes(group: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(group.column("codes").to_pylist()), np.uint8).reshape(-1, 2 * BINS)


def _crossing(group: pa.Table, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The candidate pairs of a block whose components differ, by their places in the group, in the order of the first."""
    side, root = group.column("side").to_numpy(), group.column("root").combine_chunks().dictionary_encode().indices.to_numpy()
    rows, columns = np.flatnonzero(side == OUTSIDE_ROW), np.flatnonzero(side != OUTSIDE_ROW)
    alike = agreement(codes[rows], codes[columns]) >= SKETCH_SIMILARITY * BINS
    alike &= root[rows][:, None] != root[columns]
    # Two members outside the largest component meet twice.
    alike &= (side[columns] == MAIN_COLUMN) | (rows[:, None] < columns)
    i, j = np.nonzero(alike)
    return rows[i], columns[j]


def _crossing_links(members: DataFrame, texts: DataFrame, weights, least: float) -> DataFrame:
    """Links ``a, b`` of at least the wanted similarity that join the components of each block's members.

    Each member's text goes to its block once. A text is compared with all of its candidates there at a time,
    without those that the block has joined to it already."""

    def linked(group: pa.Table) -> Iterator[pa.RecordBatch]:
        i, j = _crossing(group, _codes(group))
        weighed = [_weighed(text, weights.value) for text in texts_of(group.column("text").combine_chunks())]
        sizes = np.array([len(found) for found, _ in weighed])
        known, places = np.unique(np.concatenate([found for found, _ in weighed]), return_inverse=True)
        heavy, ends = np.concatenate([w for _, w in weighed]), np.r_[0, np.cumsum(sizes)]
        totals = np.array([w.sum() for _, w in weighed])
        component = group.column("root").combine_chunks().dictionary_encode().indices.to_numpy().copy()
        held, links = np.zeros(len(known)), []
        # A text's candidates are taken together, but not more than COUNTED_SHINGLES at a time.
        load = np.cumsum(sizes[j]) // COUNTED_SHINGLES
        starts = np.flatnonzero(np.r_[True, (i[1:] != i[:-1]) | (load[1:] != load[:-1])]) if len(i) else np.zeros(0, np.int64)
        for start, stop in zip(starts, np.r_[starts[1:], len(i)]):
            one, others = i[start], j[start:stop]
            others = others[component[others] != component[one]]
            if not len(others):
                continue
            own = slice(ends[one], ends[one + 1])
            held[places[own]] = heavy[own]
            at = np.concatenate([np.arange(ends[k], ends[k + 1]) for k in others])
            met, cuts = held[places[at]], np.r_[0, np.cumsum(sizes[others])[:-1]]
            common = np.add.reduceat(np.minimum(met, heavy[at]), cuts)
            plain = np.add.reduceat((met > 0).astype(np.int64), cuts)
            held[places[own]] = 0
            alike = np.maximum(common / (totals[one] + totals[others] - common), plain / (sizes[one] + sizes[others] - plain))
            for other in others[alike >= least]:
                if component[other] != component[one]:
                    component[component == component[other]] = component[one]
                    links.append((one, other))
        nodes, ends = group.column("node").combine_chunks(), np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([nodes.take(pa.array(ends[:, side])) for side in (0, 1)], ["a", "b"])

    return _groupwise(members.join(texts, "node"), CELL, linked, "a binary, b binary")


def _pairs_within(members: DataFrame, by: list[str], find: Callable[[pa.Table, np.ndarray], tuple]) -> DataFrame:
    """The pairs of nodes ``a < b``, each once, that ``find`` names by their places in a group and its codes."""

    def paired(group: pa.Table) -> Iterator[pa.RecordBatch]:
        i, j = find(group, _codes(group))
        nodes, low, high = group.column("node").combine_chunks(), np.minimum(i, j), np.maximum(i, j)  # in the order of nodes
        for k in range(0, len(low), PAIR_ROWS):
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(x[k:k + PAIR_ROWS])) for x in (low, high)], ["a", "b"])

    return _groupwise(members, by, paired, "a binary, b binary").distinct()


def _groupwise(members: DataFrame, by: list[str], work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """What ``work`` makes of each group of two members or more, which come in the order of their nodes."""

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            table = pa.Table.from_batches([x for x in (rest, batch) if x is not None]).combine_chunks()
            if not table.num_rows:
                continue
            keys = np.stack([table.column(name).to_numpy() for name in by])
            starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
            # The last group may go on in the next batch.
            end = table.num_rows if batch is None else int(starts[-1])
            rest = None if batch is None else table.slice(end).to_batches()[0]
            for a, b in zip(starts, np.r_[starts[1:], table.num_rows]):
                if b - a > 1 and a < end:
                    yield from work(table.slice(a, b - a))

    return members.repartition(*by).sortWithinPartitions(*by, "node").mapInArrow(grouped, schema)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _lent_texts(documents: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and ``text`` of all wanted nodes.

    One row lends its text to each node that is compared; its id is part of the key, which spreads the copies."""
    lenders = wanted.join(nodes, "node").select("node", _id(F.col("least")).alias("id"))
    return (documents.select(_node(F.col("text")).alias("node"), _id(F.col("doc_id")).alias("id"), "text")
            .join(lenders, ["node", "id"]).dropDuplicates(["node", "id"]).select("node", "text").checkpoint())


def _verified(pairs: DataFrame, texts: DataFrame, weights, least: float) -> DataFrame:
    """The pairs whose texts are similar enough."""

    @F.arrow_udf("double")
    def compared(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known, held = {}, 0  # the texts of a family come back in many pairs

        def weighed(text: str) -> tuple[np.ndarray, np.ndarray]:
            nonlocal held
            if text not in known:
                if held >= COUNTED_SHINGLES:
                    known.clear()
                    held = 0
                known[text] = _weighed(text, weights.value)
                held += len(known[text][0]) + 1
            return known[text]

        for lefts, rights in columns:
            yield pa.array([similarity(weighed(left), weighed(right)) for left, right in
                            zip(lefts.to_pylist(), rights.to_pylist())], pa.float64())

    right = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b")
    both = right.join(texts.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a")
    return both.where(compared("a_text", "b_text") >= least).select("a", "b")


def _weighed(text: str, weights: ShingleWeights) -> tuple[np.ndarray, np.ndarray]:
    found, counts = shingles(text)
    return found, counts * weights.of(found)


def connected(links: DataFrame) -> DataFrame:
    """The smallest node of its component (``root``) for every node of the links ``a, b``.

    Alternately, every node hands its smallest neighbour to its larger and to
    its smaller neighbours, until all links point to roots. Each round keeps
    at most as many links as before, whatever the shape of the component."""
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        links = small.select("x.*").where("a != b").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def duplicate_classes(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id``, ``node`` (a digest of the text) and ``root`` (the class's own digest) for every row.

    ``class_id`` is the smallest id in the class; null if no member has one.
    Texts of one class are linked by similarities of at least ``least``; equal
    texts always share a class. Null and empty texts are equal, and texts
    without words are like no other text. Other columns are ignored.
    """
    spark: SparkSession = documents.sparkSession
    bound_batches(spark)
    documents = documents.select("doc_id", "text")
    weights = spark.sparkContext.broadcast(count_shingles(documents))
    rows = _sketches(documents, weights).checkpoint()
    nodes = rows.groupBy("node").agg(F.min("doc_id").alias("least"), F.first("bands").alias("bands"),
                                     F.first("codes").alias("codes"))
    nodes = nodes.checkpoint()
    pairs = _bucket_pairs(nodes).checkpoint()
    roots = connected(_verified(pairs, _lent_texts(documents, nodes, _ends(pairs)), weights, least))
    # What failed may have stood in for a similar pair: all candidates that would still join two components are compared.
    left = _crossing_members(nodes, roots).checkpoint()
    if not left.isEmpty():
        links = _crossing_links(left, _lent_texts(documents, nodes, left.select("node").distinct()), weights, least)
        roots = connected(links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    known = nodes.select("node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    known = known.checkpoint()
    classes = known.groupBy("root").agg(F.min("least").alias("class_id"))
    return (rows.select("doc_id", "node").join(known.select("node", "root"), "node").join(classes, "root")
            .select("doc_id", "class_id", "node", "root"))


def keep_one(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row of every near-duplicate class, with all columns: the one with the
    smallest id (null last), then with the smallest digest. Repeated rows count as one."""
    classes = duplicate_classes(documents, least)
    keys = [spare_name(documents, name) for name in ("own_id", "own_node")]
    chosen = classes.groupBy("root").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), _id(F.col("doc_id")).alias(keys[0]), F.col("node").alias(keys[1]))).alias("x"))
    rows = documents.withColumns({keys[0]: _id(F.col("doc_id")), keys[1]: _node(F.col("text"))})
    return rows.join(chosen.select(*[f"x.{key}" for key in keys]), keys).dropDuplicates(keys).select(
        *[F.col(f"`{name}`") for name in documents.columns])
