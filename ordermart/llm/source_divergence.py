"""How differently the sources of a language use its words.

For every language, the counts of its terms in each source form a sparse
matrix with a row per source and a column per term.  The divergence between
two sources is a sum over all columns, but in most columns neither source has
a count, and there the summand is the same everywhere.

The columns are dealt out in blocks.  Each block's matrix is a quadtree that
halves rows and columns at each level and keeps only quadrants with a count.
Two sources are compared by walking down both of their branches at once: as
long as one of the two quadrants holds a count, both are split further, so the
walk ends at the cells where at least one source has a count.  All columns
that the walk does not reach are priced by one multiplication.

All arithmetic is exact: shares are whole billionths, and sums stay within 64
bits because the shares of a source add up to about one billion.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import map_texts, written

_LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
#: Letters, and every byte of a character beyond ASCII.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Terms that a task counts before it passes them on.
_COUNTED_TERMS = 400_000
#: Cells of a block's matrix, about.
BLOCK_CELLS = 1 << 17
#: Pairs of quadrants that a task compares at once.
_QUADRANTS = 1_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and documents (rows of docs that hold the term); null fields count as ''."""

    def rows(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> pd.DataFrame:
        sizes = [len(occurrences) for occurrences, _ in counts.values()]
        lang, source = np.array(list(counts), dtype=object).repeat(sizes, axis=0).T
        terms = pa.array([term for occurrences, _ in counts.values() for term in occurrences], pa.binary())
        return pd.DataFrame(
            {
                "lang": lang,
                "source": source,
                "term": pd.array(terms.cast(pa.string()), pd.ArrowDtype(pa.string())),
                "n": np.concatenate([np.fromiter(occurrences.values(), np.int64) for occurrences, _ in counts.values()]),
                "documents": np.concatenate([np.fromiter(map(holders.get, occurrences), np.int64) for occurrences, holders in counts.values()]),
            }
        )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, held = {}, 0
        for batch in batches:
            for lang, source, text in batch.itertuples(index=False):
                terms = _TERM.findall(text.encode().translate(_LOWER))
                occurrences, holders = counts.setdefault((lang, source), (Counter(), Counter()))
                held -= len(holders)
                occurrences.update(terms)
                holders.update(set(terms))
                held += len(holders)
                if held > _COUNTED_TERMS:
                    yield rows(counts)
                    counts, held = {}, 0
        if counts:
            yield rows(counts)

    fields = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = map_texts(fields, run, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: str, total: str) -> Column:
    """Billionths of the occurrences that a term has, with one added to the count of each term; at least 1."""
    return F.expr(f"1 + (1000000000BD * ({n} + 1)) div ({total} + terms)")


def _gap(share: str, other: str) -> Column:
    """The squared difference of two shares over the second, rounded down."""
    return F.expr(f"(({share} - {other}) * ({share} - {other})) div {other}")


class CountTree:
    """A quadtree over the cells of a matrix that hold a count.

    levels[k] has the quadrants of 2**k rows and columns with any count, as
    sorted codes; cells[i] is the share at the i-th code of levels[0].
    """

    def __init__(self, n_rows: int, rows: np.ndarray, columns: np.ndarray, shares: np.ndarray):
        self.n_rows = n_rows
        self.height = max(1, n_rows - 1, int(columns.max())).bit_length()
        self.width = int(columns.max()) + 1
        codes = rows * self.width + columns
        order = np.argsort(codes)
        self.cells = shares[order]
        self.levels = [codes[order]]
        self.levels += [np.unique((rows >> k) * self.width + (columns >> k)) for k in range(1, self.height + 1)]

    def find(self, level: int, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each quadrant holds a count, and its place in the level if so."""
        codes = rows * self.width + columns
        place = np.searchsorted(self.levels[level], codes).clip(max=len(self.levels[level]) - 1)
        return self.levels[level][place] == codes, place

    def cells_of_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
        """Rows a < b for each column in which either holds a count, and what find() says of both cells."""
        start = np.zeros(1, np.int64)
        waiting = [(self.height, start, start, start)]
        while waiting:
            level, a, b, column = waiting.pop()
            found = [self.find(level, row, column) for row in (a, b)]
            held = found[0][0] | found[1][0]
            a, b, column = a[held], b[held], column[held]
            if level == 0:
                yield a, b, [(has[held], place[held]) for has, place in found]
                continue
            # Each quadrant has two halves in both directions; pairs of rows are compared once.
            halves = np.arange(8)
            a, b, column = ((x[:, None] * 2 + half).ravel() for x, half in zip((a, b, column), (halves >> 2, halves >> 1 & 1, halves & 1)))
            last_row, last_column = self.n_rows - 1 >> level - 1, self.width - 1 >> level - 1
            inside = (b <= last_row) & (column <= last_column) & ((a < b) if level == 1 else (a <= b))
            a, b, column = a[inside], b[inside], column[inside]
            for at in range(0, len(a), _QUADRANTS):
                part = slice(at, at + _QUADRANTS)
                waiting.append((level - 1, a[part], b[part], column[part]))


def _compare_block(key: tuple, cells: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """The sum over the columns of a block in which either source has a count, and their number, for pairs of sources."""
    out = []
    if len(cells) and len(sources) > 1:
        blank = sources.sort_values("row")["blank"].to_numpy()
        columns = pd.factorize(cells["term"])[0].astype(np.int64)
        tree = CountTree(len(blank), cells["number"].to_numpy(), columns, cells["share"].to_numpy())
        for a, b, ((has_a, at_a), (has_b, at_b)) in tree.cells_of_pairs():
            if not len(a):
                continue
            p, q = np.where(has_a, tree.cells[at_a], blank[a]), np.where(has_b, tree.cells[at_b], blank[b])
            pair = a * len(blank) + b
            order = np.argsort(pair, kind="stable")
            first = np.flatnonzero(np.diff(pair[order], prepend=-1))
            counted = np.diff(np.append(first, len(pair)))
            square = (p - q) ** 2
            for this, other, by in ((a, b, q), (b, a, p)):
                sums = np.add.reduceat((square // by)[order], first)
                out.append(pd.DataFrame({"number": this[order][first], "other": other[order][first], "gaps": sums, "counted": counted}))
    found = pd.concat(out) if out else pd.DataFrame(columns=["number", "other", "gaps", "counted"], dtype=np.int64)
    return found.assign(lang=key[0])[["lang", "number", "other", "gaps", "counted"]]


def _ranked(rows: DataFrame, part: str, top: int | None = None) -> DataFrame:
    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = rows.withColumn("rank", F.row_number().over(by_value))
    ranked = ranked if top is None else ranked.where(F.col("rank") <= top)
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def audit(spark: SparkSession, docs: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Divergence of every source from the other sources of its language, and the terms it overuses.

    Returns lang, source, part, item, value and rank (from 1, by falling value,
    then item).  In part "pair" the item is another source of the language; in
    part "term" it is one of the top_terms terms that the source uses more than
    the language as a whole.  Only terms in min_documents documents of the
    language or more take part.

    docs has lang, source and text; null counts as '' in each, repeated rows
    are documents of their own, and other columns are ignored.  A source
    without terms is compared like any other.  An empty table gives an empty
    result.
    """
    all_sources = Window.partitionBy("lang", "term")
    counts = term_counts(docs).select(
        "lang", "source", "term", "n", F.sum("n").over(all_sources).alias("lang_n"),
        F.sum("documents").over(all_sources).alias("held_by"), (F.col("source") == F.min("source").over(all_sources)).alias("is_first"),
    )
    kept = written(spark, counts.where(F.col("held_by") >= min_documents).drop("held_by"), "kept-terms")

    # Totals of every source, also of those without a kept term.
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    of_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("is_first").alias("firsts"))
    lang = Window.partitionBy("lang")
    totals = named.join(of_source, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
        F.coalesce(F.sum("total").over(lang), F.lit(0)).alias("lang_total"), F.coalesce(F.sum("firsts").over(lang), F.lit(0)).alias("terms"),
        F.count(F.lit(1)).over(lang).alias("sources"), (F.row_number().over(lang.orderBy("source")) - 1).cast("long").alias("number"),
    )
    blocks = F.ceil(F.col("terms") * F.col("sources") / BLOCK_CELLS)
    blank = F.when(F.col("terms") > 0, _share("0", "total")).otherwise(1)
    sources = written(spark, totals.withColumns({"blocks": blocks, "blank": blank}), "sources")

    shares = kept.join(sources, ["lang", "source"]).withColumns({"share": _share("n", "total"), "lang_share": _share("lang_n", "lang_total")})
    overused = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), _gap("share", "lang_share").alias("value")
    )

    cells = shares.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "number", "term", "share")
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    dealt = sources.where("blocks > 0").select(F.col("lang").alias("of"), block, F.col("number").alias("row"), "blank")
    compared = cells.groupBy("lang", "block").cogroup(dealt.groupBy("of", "block")).applyInPandas(
        _compare_block, "lang string, number long, other long, gaps long, counted long"
    )
    sums = compared.groupBy("lang", "number", "other").agg(F.sum("gaps").alias("gaps"), F.sum("counted").alias("counted"))
    others = sources.select("lang", F.col("number").alias("other"), F.col("source").alias("item"), F.col("blank").alias("other_blank"))
    pairs = sources.join(others, "lang").where("number <> other").join(sums, ["lang", "number", "other"], "left")
    value = F.coalesce("gaps", F.lit(0)) + (F.col("terms") - F.coalesce("counted", F.lit(0))) * _gap("blank", "other_blank")
    return _ranked(pairs.withColumn("value", value), "pair").unionByName(_ranked(overused, "term", top_terms))
