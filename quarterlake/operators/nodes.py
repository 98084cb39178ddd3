"""Schema-free walk of JSON documents into one row per node.

Each document is expanded into nodes
``(pos, key, kind, v)``: ``pos`` is the array of child positions from the
root (so ordering by ``pos`` is depth-first document order, a parent before
its children), ``key`` the object key (NULL for array elements and the
root), ``kind`` one of object/array/string/number/boolean/null and ``v``
the value as a VARIANT.

Objects are read with ``from_json(text, 'map<string,string>')`` beside
``'map<string,variant>'``: the first keeps document key order and gives the
nested text to expand next, the second gives exact value types. The recursion
runs inside each document's row, as often as that document is nested, so one
deep file costs the others nothing and the plan has the same few steps for all.
There is no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NODE = "struct<pos:array<int>,key:string,txt:string,v:variant,kind:string,pending:boolean>"

_KIND = ("CASE WHEN {v} IS NULL THEN 'null' "
         "WHEN try_variant_get({v}, '$', 'struct<>') IS NOT NULL THEN 'object' "
         "ELSE CASE substr(to_json({v}), 1, 1) WHEN '[' THEN 'array' WHEN '\"' THEN 'string' "
         "WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END END")


def kind_sql(v: str) -> str:
    return _KIND.format(v=v)


def nesting(text: Column) -> Column:
    """How deep brackets are nested in a JSON text; brackets inside strings can only raise it."""
    brackets = F.split(F.regexp_replace(text, r"[^\[\]{}]+", ""), "")
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def follow(level: Column, bracket: Column) -> Column:
        now = level["now"] + F.when(bracket.isin("[", "{"), 1).when(bracket.isin("]", "}"), -1).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(level["most"], now).alias("most"))

    return F.aggregate(brackets, start, follow, lambda level: level["most"])


def json_nodes(files: DataFrame, keys: list[str], text_col: str = "content",
               stop: Callable[[str, str], str] | None = None,
               keep_object_text: bool = False) -> DataFrame:
    """Nodes of every document of ``files`` (which must be JSON objects).

    ``stop(v, kind)`` may return an SQL predicate; a container for which it
    holds is emitted but not expanded. ``keep_object_text`` keeps the JSON
    text of object nodes (column ``txt``).
    """
    def opened(v: str, kind: str) -> str:
        cont = f"{kind} IN ('object', 'array')"
        return f"({cont} AND NOT coalesce({stop(v, kind)}, false))" if stop else f"({cont})"

    root_kind = "'object'"
    # The root value is only needed when a stop rule looks at it.
    root_v = f"try_parse_json({text_col})" if stop else "CAST(NULL AS variant)"
    root = (f"CAST(named_struct('pos', CAST(array() AS array<int>), 'key', CAST(NULL AS string), "
            f"'txt', {text_col}, 'v', {root_v}, 'kind', {root_kind}, "
            f"'pending', {opened(root_v, root_kind)}) AS {NODE})")

    def children(pairs: str, key: str) -> str:
        typed = (f"transform({pairs}, (c, i) -> named_struct('pos', concat(n.pos, array(i)), "
                 f"'key', {key}, 'txt', c.t, 'v', c.w, 'kind', {kind_sql('c.w')}))")
        return (f"transform({typed}, x -> named_struct('pos', x.pos, 'key', x.key, 'txt', x.txt, "
                f"'v', x.v, 'kind', x.kind, 'pending', {opened('x.v', 'x.kind')}))")

    obj_children = children(
        "zip_with(map_entries(from_json(n.txt, 'map<string,string>')), "
        "map_values(from_json(n.txt, 'map<string,variant>')), (e, w) -> struct(e.key AS k, e.value AS t, w AS w))",
        "c.k")
    arr_children = children(
        "zip_with(from_json(n.txt, 'array<string>'), from_json(n.txt, 'array<variant>'), "
        "(t, w) -> struct(t AS t, w AS w))",
        "CAST(NULL AS string)")
    keep_txt = "IF(n.kind = 'object', n.txt, NULL)" if keep_object_text else "CAST(NULL AS string)"
    # An expanded container is represented by its children from here on, so
    # its value is dropped instead of being copied through every later level.
    closed = (f"named_struct('pos', n.pos, 'key', n.key, 'txt', {keep_txt}, 'v', CAST(NULL AS variant), "
              f"'kind', n.kind, 'pending', false)")
    step = (f"CASE WHEN n.pending THEN concat(array(CAST({closed} AS {NODE})), "
            f"CAST(CASE WHEN n.kind = 'object' THEN {obj_children} ELSE {arr_children} END AS array<{NODE}>)) "
            f"ELSE array(n) END")
    nodes = F.expr(f"aggregate(sequence(1, levels), array({root}), (nodes, level) -> "
                   f"CASE WHEN exists(nodes, n -> n.pending) THEN flatten(transform(nodes, n -> {step})) ELSE nodes END)")
    df = files.withColumn("levels", nesting(F.col(text_col))).select(*keys, F.explode(nodes).alias("n"))
    cols = [*keys, "n.pos", "n.key", "n.kind", "n.v"] + (["n.txt"] if keep_object_text else [])
    return df.select(*cols)


def depth(pos: Column | str = "pos") -> Column:
    return F.size(pos)
