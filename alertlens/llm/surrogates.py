"""Replace personal data by surrogates that keep texts natural and linkable.

An entity gets the same surrogate wherever it occurs, and no two entities get
the same one. Surrogates are drawn with a secret key, so tasks agree on them
without talking to each other. Draws that collide are found by grouping the
distinct entities of the whole corpus; all but one of them draw again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.llm.entities import draw_surrogate, find_entities, laid_out
from alertlens.llm.storage import free_name, stored


def mentions(docs: DataFrame, key: bytes, id_col: str, text_col: str) -> DataFrame:
    """Distinct ``id, kind, value, surrogate`` of every document, with first draws."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {(e.kind, e.value) for e in find_entities(text or "")}
                rows += [(doc, kind, value, draw_surrogate(key, kind, value)) for kind, value in sorted(own)]
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["id", "kind", "value", "surrogate"]
            )

    narrow = docs.select(F.col(id_col).cast("long"), text_col)
    return narrow.mapInArrow(found, "id long, kind string, value string, surrogate string")


def redrawn(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind, value, surrogate`` of the entities that can't keep their first draw.

    A draw fails when another entity of the kind holds it, or when it is itself
    a value that occurs in the corpus (not asked of names, which come from one
    list). Of several entities with one draw, the smallest value keeps it.
    """

    def again(attempt: int):
        def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kinds, values = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                new = [draw_surrogate(key, kind, value, attempt) for kind, value in zip(kinds, values)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(new, pa.string())], batch.schema.names[:3])

        return drawn

    # Names of either gender share lists, so they are compared as one family.
    family = F.split("kind", " ")[0].alias("family")
    real = entities.where("kind NOT LIKE 'given%' AND kind <> 'surname'").select(family, F.col("value").alias("surrogate"))
    final, attempt = None, 0
    waiting = entities.select("kind", "value", "surrogate", F.lit(0).alias("turn"))
    settled = None
    while True:
        holders = waiting if settled is None else settled.unionByName(waiting)
        order = Window.partitionBy("family", "surrogate").orderBy("turn", "value", "kind")
        ranked = holders.select("*", family).withColumn("place", F.row_number().over(order))
        known = real.distinct().withColumn("known", F.lit(True))
        ranked = ranked.join(known, ["family", "surrogate"], "left")
        failed = ranked.where((F.col("turn") == attempt) & ((F.col("place") > 1) | F.col("known")))
        failed = stored(failed.select("kind", "value", "surrogate"), "failed")
        if failed.isEmpty():
            break
        settled = holders.join(failed.select("kind", "value"), ["kind", "value"], "left_anti")
        attempt += 1
        waiting = failed.mapInArrow(again(attempt), "kind string, value string, surrogate string")
        waiting = stored(waiting.withColumn("turn", F.lit(attempt)), "redrawn")
        settled = stored(settled.select("kind", "value", "surrogate", "turn"), "settled")
        final = settled.unionByName(waiting)
    if final is None:
        return entities.select("kind", "value", "surrogate").limit(0)
    return final.where("turn > 0").select("kind", "value", "surrogate")


def replace_entities(
    docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text", count_col: str | None = None
) -> DataFrame:
    """Return ``docs`` with every entity in its texts replaced; all else stays as it is.

    ``count_col`` names a column to add with the number of replaced mentions.
    The same key gives the same surrogates in every run over the same corpus.

    Null texts stay null and texts without entities stay unchanged. Rows with
    null or repeated ids are treated like others. An empty table gives an
    empty result.
    """
    found = stored(mentions(docs, key, id_col, text_col), "mentions")
    changed = stored(redrawn(found.select("kind", "value", "surrogate").distinct(), key), "changed")
    # Few draws fail, so few documents have any; Spark broadcasts the table only if it is small.
    pairs = F.struct(F.concat_ws("\0", "kind", "value").alias("k"), F.col("new").alias("v"))
    special = changed.withColumnRenamed("surrogate", "new").join(found, ["kind", "value"])
    special = stored(special.groupBy("id").agg(F.collect_set(pairs).alias("redraws")), "special")
    own_id, redraws = free_name(docs, "entity_doc"), free_name(docs, "redraws")
    schema = docs.schema if count_col is None else docs.withColumn(count_col, F.lit(0)).schema
    place = docs.columns.index(text_col)

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, own in zip(batch.column(place).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                entities, parts, at = find_entities(text or ""), [], 0
                again = {pair["k"]: pair["v"] for pair in own or ()}
                for start, end, kind, value in entities:
                    new = again.get(f"{kind}\0{value}") or draw_surrogate(key, kind, value)
                    parts += [text[at:start], laid_out(text[start:end], kind, new)]
                    at = end
                texts.append("".join([*parts, text[at:]]) if entities else text)
                counts.append(len(entities))
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            if count_col is not None:
                columns.append(pa.array(counts, pa.int32()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    special = special.toDF(own_id, redraws)
    same = docs[id_col].cast("long").eqNullSafe(special[own_id])
    joined = docs.join(special, same, "left").drop(own_id)
    return joined.mapInArrow(replaced, schema)
