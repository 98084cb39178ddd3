"""Schema-free extraction jobs over JSON documents.

They find figures by key name at any depth instead of relying on a fixed
shape, which makes them robust to files whose layout drifts. All build on
:func:`quarterlake.operators.nodes.json_nodes`; per-document results are
aggregations keyed by path, and since every node of a document is produced
in the task that read the document, the partial aggregation leaves one row
per document before any shuffle.

Numbers are coerced leniently (see :mod:`quarterlake.functions.json_values`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.json_values import is_truthy, lenient_number, plain_text, strip_text
from quarterlake.operators.nodes import json_nodes, kind_sql

# Key names (compared in lower case) whose values are summed as amounts / counts.
AMOUNT_KEYS = ("amount", "amt", "volume", "total_amount")
COUNT_KEYS = ("count", "no_of_transactions", "transactions", "total_count")
# Keys tried in order for the amount of a named object.
NAMED_AMOUNT_KEYS = ("amount", "amt", "value")
# Keys that make an object with a 'brand' a device entry, and the keys tried for its count.
BRAND_TRIGGER_KEYS = ("count", "value", "percentage", "total")
BRAND_COUNT_KEYS = ("count", "value", "total")


def json_deep_totals(files: DataFrame, key: str = "path") -> DataFrame:
    """Per document: sums of amount-like and count-like keys below the root object.

    NULL when no such key occurs; 0 when keys occur but none holds a number.
    """
    nodes = json_nodes(files, [key])
    lk = F.lower("key")
    inner = F.size("pos") >= 2
    num = lenient_number(F.col("v"), F.col("kind"))

    def total(names):
        hit = inner & lk.isin(list(names))
        return F.when(F.count_if(hit) == 0, F.lit(None).cast("double")).otherwise(
            F.coalesce(F.sum(F.when(hit, num)), F.lit(0.0)))
    return nodes.groupBy(key).agg(total(AMOUNT_KEYS).alias("amount"), total(COUNT_KEYS).alias("count"))


def _value_in(m: str, k: str) -> tuple:
    v = F.expr(f"{m}['{k}']")
    return v, F.expr(kind_sql(f"{m}['{k}']"))


def _first_truthy_number(m: str, keys: tuple[str, ...], fallback: str):
    """Number of the first truthy value among ``keys`` of map ``m``, else of ``fallback``."""
    expr = None
    for k in keys:
        v, kind = _value_in(m, k)
        cond = is_truthy(v, kind)
        expr = F.when(cond, lenient_number(v, kind)) if expr is None else expr.when(cond, lenient_number(v, kind))
    fv, fk = _value_in(m, fallback)
    return expr.otherwise(lenient_number(fv, fk))


def json_named_amounts(files: DataFrame, triggers: tuple[str, ...] = ("amount", "count"),
                       key: str = "path") -> DataFrame:
    """(type, amount) for every object holding ``name`` beside a trigger key.

    The type is the name text stripped of surrounding whitespace; the amount
    is the first truthy of amount, amt, value (else value's number).
    """
    objs = (json_nodes(files, [key], keep_object_text=True).where(F.col("kind") == "object")
            .select(key, F.expr("from_json(txt, 'map<string,variant>')").alias("_m")))
    has_trigger = None
    for t in triggers:
        c = F.expr(f"map_contains_key(_m, '{t}')")
        has_trigger = c if has_trigger is None else (has_trigger | c)
    name_v, name_k = _value_in("_m", "name")
    cond = F.expr("map_contains_key(_m, 'name')") & has_trigger & (name_k != "null")
    return (objs.where(cond)
            .select(key, strip_text(plain_text(name_v, name_k)).alias("type"),
                    _first_truthy_number("_m", NAMED_AMOUNT_KEYS, "value").alias("amount")))


def _brand_match(v: str, kind: str) -> str:
    has = " OR ".join(f"variant_get({v}, '$.{k}', 'variant') IS NOT NULL" for k in BRAND_TRIGGER_KEYS)
    return f"({kind} = 'object' AND variant_get({v}, '$.brand', 'variant') IS NOT NULL AND ({has}))"


def json_brand_counts(files: DataFrame, key: str = "path") -> DataFrame:
    """Device-brand user counts summed over documents, matched schema-free.

    An object with ``brand`` and one of count/value/percentage/total is an
    entry; the walk does not descend into entries.
    """
    nodes = json_nodes(files, [key], stop=_brand_match)
    entries = nodes.where(F.expr(_brand_match("v", "kind")))
    m = F.expr("try_variant_get(v, '$', 'map<string,variant>')").alias("_m")
    entries = entries.select(key, m)
    brand_v, brand_k = _value_in("_m", "brand")
    brand = strip_text(plain_text(brand_v, brand_k, null_text="None"))
    count = F.coalesce(_first_truthy_number("_m", BRAND_COUNT_KEYS, "total"), F.lit(0.0))
    return (entries.select(brand.alias("brand"), count.alias("count"))
            .groupBy("brand").agg(F.sum("count").alias("count"))
            .orderBy(F.desc("count"), "brand"))


def json_first_registered(files: DataFrame, key: str = "path") -> DataFrame:
    """Per document: the number of the first registration-like key in document order.

    A key matches when its lower-case name contains ``register`` or equals
    ``count``. No match gives 0; a match without a number gives NULL.
    """
    nodes = json_nodes(files, [key])
    lk = F.lower("key")
    match = F.col("key").isNotNull() & (lk.contains("register") | (lk == "count"))
    first = F.min_by(F.when(match, F.struct(lenient_number(F.col("v"), F.col("kind")).alias("x"))),
                     F.when(match, F.col("pos")))
    return (nodes.groupBy(key).agg(first.alias("_f"))
            .select(key, F.when(F.col("_f").isNull(), F.lit(0.0)).otherwise(F.col("_f.x")).alias("registered")))
