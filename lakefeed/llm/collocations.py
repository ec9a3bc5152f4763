"""Phrases whose words stand together more often than apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefeed.llm.text import mix, prepare, stored
from lakefeed.session import read_source

#: Longest phrase, in words.
DEPTH = 4
#: Counters for word pairs, and counters that travel together.
PAIR_BUCKETS = 1 << 24
RANGE = 1 << 16
#: Words of a language that a task sorts at once, at most two times over.
TOGETHER = 1 << 20
#: Pointers that one sort of routed suffixes takes, unless one route has more.
ROUTED = 500_000
BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\xff" * 10)


class WordNumbers(dict):
    """Numbers words from 1 in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


def numbered_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Language, words and word numbers of many texts at a time; 0 stands between pieces.

    Word ``i`` of the array has the number ``i``.  Bytes of 255, which UTF-8 never
    has, mark where pieces end.  Where a very long text is parted, the first words
    of the next part are added as negative numbers: phrases may go on in them.
    """
    def flushed(lang: str) -> tuple[str, pa.Array, np.ndarray]:
        words, parts, _ = held.pop(lang)
        numbers = np.concatenate(parts)
        numbers[np.abs(numbers) == words.get(b"\xff", -1)] = 0
        return lang, pa.array([b"", *(b"" if w == b"\xff" else w for w in words)]).cast(pa.string()), numbers

    held: dict[str, tuple[WordNumbers, list[np.ndarray], int]] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            pieces = (text or "").encode("utf-8").lower().translate(BREAKS).replace(b"\xff", b" \xff ")
            tokens = pieces.split()
            for start in range(0, len(tokens), TOGETHER):
                words, parts, size = held.get(lang) or (WordNumbers(), [], 0)
                some = tokens[start : start + TOGETHER + DEPTH - 1]
                numbers = np.fromiter(map(words.__getitem__, some), dtype=np.int64, count=len(some))
                parts += [numbers[:TOGETHER], -numbers[TOGETHER:], np.zeros(1, dtype=np.int64)]
                held[lang] = words, parts, size + len(some)
                if size + len(some) >= TOGETHER:
                    yield flushed(lang)
    for lang in list(held):
        yield flushed(lang)


def pair_buckets(lang: str, words: pa.Array, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a word pair begins at each place, and the pair's counter."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), dtype=np.uint64, count=len(words))
    own = hashes[np.abs(numbers)] + np.uint64(xxhash.xxh3_64_intdigest(lang))
    following = np.append(numbers[1:], 0)
    pair = mix(own * np.uint64(0x9E3779B97F4A7C15) + hashes[np.abs(following)])
    return (numbers != 0) & (following != 0), (pair % np.uint64(PAIR_BUCKETS)).astype(np.int64)


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """One bit per counter: whether the word pairs counted there reach ``least`` together.

    A counter stops at 255 or ``least``, so its size and that of all counters are
    fixed.  Pairs that share one can only make it too high: no frequent pair is lost.
    """
    limit = min(least, 255)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PAIR_BUCKETS, dtype=np.uint8)
        for lang, words, numbers in numbered_texts(batches):
            pairs, buckets = pair_buckets(lang, words, numbers)
            used, n = np.unique(buckets[pairs & (numbers > 0)], return_counts=True)
            counts[used] = np.minimum(counts[used] + n, limit)
        for start in range(0, PAIR_BUCKETS, RANGE):
            part = counts[start : start + RANGE]
            if part.any():
                yield pa.RecordBatch.from_pydict({"start": pa.array([start], pa.int32()), "counts": pa.array([part.tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, counts in zip(batch.column("start").to_pylist(), batch.column("counts").to_pylist()):
                before = sums.get(start, np.zeros(RANGE, dtype=np.int64))
                sums[start] = np.minimum(before + np.frombuffer(counts, dtype=np.uint8), limit)
        for start, total in sums.items():
            bits = np.packbits(total >= limit).tobytes()
            yield pa.RecordBatch.from_pydict({"start": pa.array([start], pa.int32()), "bits": pa.array([bits], pa.binary())})

    parts = docs.mapInArrow(count, "start int, counts binary").repartition("start").mapInArrow(add, "start int, bits binary")
    frequent = np.zeros(PAIR_BUCKETS // 8, dtype=np.uint8)
    for start, bits in parts.collect():
        frequent[start // 8 : (start + RANGE) // 8] = np.frombuffer(bits, dtype=np.uint8)
    return frequent


def suffixes(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Counted word suffixes: ``lang``, the leading words ``lead`` that route them, the ``rest`` and ``n``.

    Every word is a suffix of its own.  Where a frequent pair may begin there is a
    second one, which goes on as long as its pairs may be frequent, up to
    ``DEPTH`` words.  Equal suffixes of a task are counted before they leave it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(lead: pa.Array, rest: pa.Array, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            table = pa.table({"lang": pa.repeat(pa.scalar(lang), len(n)), "lead": lead, "rest": rest, "n": pa.array(n, pa.int64())})
            yield from table.to_batches(max_chunksize=50_000)

        for lang, words, numbers in numbered_texts(batches):
            n = np.bincount(numbers[numbers > 0], minlength=1)
            used = np.flatnonzero(n)
            yield from rows(words.take(pa.array(used)), pa.repeat(pa.scalar(""), len(used)), n[used])
            pairs, buckets = pair_buckets(lang, words, numbers)
            goes_on = np.append(pairs & (shared.value[buckets >> 3] >> (7 - (buckets & 7)).astype(np.uint8) & 1).astype(bool), np.zeros(DEPTH, dtype=bool))
            at = np.flatnonzero(goes_on[: len(numbers)] & (numbers > 0))
            plain, columns, more = np.append(np.abs(numbers), np.zeros(DEPTH, dtype=np.int64)), [], np.ones(len(at), dtype=bool)
            for i in range(DEPTH):
                columns.append(np.where(more, plain[at + i], 0))
                more &= goes_on[at + i]
            size = np.int64(len(words))
            _, first, lead = np.unique(columns[0] * size + columns[1], return_index=True, return_inverse=True)
            for column in columns[2:]:
                _, first, lead, n = np.unique(lead * size + column, return_index=True, return_inverse=True, return_counts=True)
            if len(at):
                texts = [words.take(pa.array(c[first])) for c in columns]
                joined = [pc.ascii_rtrim(pc.binary_join_element_wise(*t, " "), " ") for t in (texts[:2], texts[2:])]
                yield from rows(*joined, n)

    return docs.mapInArrow(cut, "lang string, lead string, rest string, n long")


def sorted_counts(symbols: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Every prefix of the rows of ``symbols`` that counts ``least`` or more: a row that has it, its length and count.

    A multikey quicksort: pointers to rows are parted into those with a smaller,
    the same and a greater symbol than a pivot.  The same ones have one prefix in
    common, so their weight is its count, and they are parted again by their next
    symbol.  Parts that weigh less than ``least`` are left as they are.  The
    symbol 0 ends a row.
    """
    todo = [(np.arange(len(symbols)), 0)]
    while todo:
        pointers, depth = todo.pop()
        column = symbols[pointers, depth]
        pivot = column[len(column) // 2]
        for part in (pointers[column < pivot], pointers[column > pivot]):
            if len(part) and weights[part].sum() >= least:
                todo.append((part, depth))
        same = pointers[column == pivot]
        count = int(weights[same].sum())
        if pivot and count >= least:
            yield int(same[0]), depth + 1, count
            if depth + 1 < symbols.shape[1]:
                todo.append((same, depth + 1))


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, number of ``words`` and ``f`` of all phrases that occur ``least`` times or more.

    A row with a null phrase has the number of all words of its language.
    """
    prefix = "lang string, phrase string, words int, f long"

    def counted(table: pa.Table) -> pa.RecordBatch:
        numbers, leads, rests = {"": 0}, table.column("lead").to_pylist(), table.column("rest").to_pylist()
        langs, n = table.column("lang").to_pylist(), table.column("n").to_numpy()
        symbols = np.zeros((len(n), DEPTH - 1), dtype=np.int64)
        symbols[:, 0] = [numbers.setdefault((lang, lead), len(numbers)) for lang, lead in zip(langs, leads)]
        for i, rest in enumerate(rests):
            if rest:
                for j, word in enumerate(rest.split(" "), 1):
                    symbols[i, j] = numbers.setdefault(word, len(numbers))
        found = [
            (langs[row], " ".join([leads[row], *rests[row].split(" ")[: depth - 1]]), count)
            for row, depth, count in sorted_counts(symbols, n, least)
        ]
        totals: dict[str, int] = {}
        for lang, lead, count in zip(langs, leads, n.tolist()):
            if " " not in lead:
                totals[lang] = totals.get(lang, 0) + count
        rows = [(lang, phrase, phrase.count(" ") + 1, f) for lang, phrase, f in found] + [(lang, None, 0, f) for lang, f in totals.items()]
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.string(), pa.string(), pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "phrase", "words", "f"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, limit = [], 0, ROUTED
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= limit:
                table = pa.Table.from_batches(held)
                # The last route may go on in the next batch.
                last = (table.column("lead")[-1], table.column("lang")[-1])
                other = pc.or_(pc.not_equal(table.column("lead"), last[0]), pc.not_equal(table.column("lang"), last[1]))
                done = table.filter(other)
                if done.num_rows:
                    yield counted(done)
                    held = table.filter(pc.invert(other)).to_batches()
                    size = sum(b.num_rows for b in held)
                limit = max(ROUTED, 2 * size)
        if held:
            yield counted(pa.Table.from_batches(held))

    routed = suffixes(docs, frequent_pairs(docs, least)).repartition("lang", "lead")
    found = routed.sortWithinPartitions(F.xxhash64("lang", "lead"), "lang", "lead").mapInArrow(sort, prefix)
    return stored(found, "phrases")


def cut_scores(phrases: DataFrame) -> DataFrame:
    """``a``, ``l``, ``r`` and ``score`` of every phrase of two words or more, for its lowest-scoring cut."""
    words = F.split("phrase", " ")
    cuts = phrases.filter("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    parts = cuts.select(
        "lang", "phrase", "words", F.col("f").alias("a"), "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right"),
    )
    lefts = phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    rights = phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    # Decimals: the product may not fit into 64 bits.
    score = F.expr("(CAST(a AS DECIMAL(19, 0)) * 2000000BD) DIV (CAST(l AS DECIMAL(19, 0)) + CAST(r AS DECIMAL(19, 0)))")
    scored = parts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of every language, by how firmly their words belong together.

    ``a`` counts the phrase's occurrences, ``l`` and ``r`` those of its two parts
    where it is cut best, ``n`` all words of the language.  ``score`` is
    2,000,000 a / (l + r), rounded down.  Phrases under ``least`` occurrences are
    left out, and so are those of which four in five stand within one longer phrase.

    Null texts are empty, and a null ``lang`` is ``und``.  Texts that repeat count
    each time.  Ties go to the more frequent phrase, then to the smaller one by its
    UTF-8 bytes.  Without phrases there is no row.  Other columns are not read.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = phrase_counts(texts, least)
    phrases = counts.filter("phrase IS NOT NULL")
    words = F.split("phrase", " ")
    longer = phrases.filter("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1))).select(
        "lang", F.array_join(F.slice(words, F.col("start"), F.col("size")), " ").alias("phrase"), "f"
    )
    around = inner.groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    free = cut_scores(phrases).join(around, ["lang", "phrase"], "left").filter("around IS NULL OR 100BD * around < 80BD * a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = free.withColumn("rank", rank).filter(F.col("rank") <= top)
    totals = counts.filter("phrase IS NULL").groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collocations of every language of the corpus."""
    prepare(spark)
    return collocations(read_source(spark, sf_dir, "documents"))
