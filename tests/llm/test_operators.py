"""Small tables with odd rows, compared with brute force or hand-made results."""

from __future__ import annotations

import os
import random
import re
import textwrap
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarterlake.llm import near_duplicates, repeated_passages
from quarterlake.llm.components import connected_components
from quarterlake.llm.language import identify_language, language_profiles
from quarterlake.llm.licences import NAMES, TEXTS, scan_licences, words_needed
from quarterlake.llm.main_text import extract_main_text, main_text
from quarterlake.llm.mixing import domain_shares, mix_to_targets, shares_in_reach, train_domains
from quarterlake.llm.near_duplicates import near_duplicate_groups
from quarterlake.llm.nearest_neighbours import nearest_neighbours
from quarterlake.llm.packing import WIDTH, WordTokenizer, pack_documents
from quarterlake.llm.repeated_passages import LENGTH, remove_repeated_passages
from quarterlake.llm.top_products import top_products
from quarterlake.llm.toxicity import score_toxicity, train_toxicity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DOCS = "doc_id long, text string, score int, start string"  # with columns that operators use themselves


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts: nulls, blanks, copies, near copies, a repeated row and a very long text."""
    base = words(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    texts = [None, "", " \t\n", "One", "one", base, base.upper(), near, words(2, 80) + " " + base[:300], words(3, 30_000)]
    rows = [(i, t, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, base, 1, None)], DOCS)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 9)] + [(20, 30), (30, 40), (40, 20), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 1 for i in range(1, 10)}, 20: 20, 30: 20, 40: 20}


def test_near_duplicates(odd_docs):
    rows = near_duplicate_groups(odd_docs, shingle=2).collect()
    got = {r.doc_id: (r.component_id, r.kept) for r in rows}
    assert len(rows) == 12 and got[None] == (None, True)
    assert got == {None: (None, True), 0: (0, True), 1: (1, True), 2: (2, True), 3: (3, True), 4: (3, False),
                   5: (5, True), 6: (5, False), 7: (5, False), 8: (8, True), 9: (9, True)}


def test_near_duplicates_in_different_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 1)
    half = F.pmod(F.xxhash64("id"), F.lit(2))
    ids = [r.id for r in spark.range(100).groupBy(half).agg(F.min("id").alias("id")).orderBy("id").collect()]
    base = words(1, 120)
    docs = spark.createDataFrame([(ids[0], base), (ids[1], base + " end")], "doc_id long, text string")
    assert {r.component_id for r in near_duplicate_groups(docs, shingle=2).collect()} == {ids[0]}


def test_large_buckets_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    component = {n: 0 if n < 50 else n for n in range(400)}
    placed = spark.createDataFrame([(1, 0, n, c, 20) for n, c in component.items()],
                                   "bucket long, band int, node long, component long, blocks int")
    blocks, met = {}, set()
    for r in near_duplicates._dealt(placed).collect():
        blocks.setdefault(r.block, []).append(r)
    assert max(map(len, blocks.values())) < 4 * 20
    for rows in blocks.values():
        met |= {frozenset((a.node, b.node)) for a in rows if a.home for b in rows if b.guest}
    assert all(frozenset((a, b)) in met for a in component for b in range(a) if component[a] != component[b])


def test_near_duplicates_of_nothing(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_passages(odd_docs):
    seen, want = set(), {}
    rows = {r.doc_id: r.text for r in odd_docs.where("doc_id is not null").collect()}
    for doc_id in sorted(rows):
        text = (rows[doc_id] or "").encode()
        gone = bytearray(len(text))
        for at in range(len(text) - LENGTH + 1):
            if text[at:at + LENGTH] in seen:
                gone[at:at + LENGTH] = b"\1" * LENGTH
            seen.add(text[at:at + LENGTH])
        want[doc_id] = bytes(c for c, g in zip(text, gone) if not g)
    got = remove_repeated_passages(odd_docs, keep=("start",)).collect()
    assert {r.doc_id: bytes(r.kept) for r in got if r.doc_id is not None} == want
    assert len(got) == 12 and len(want[8]) < len(rows[8])


def test_packing_round_trip(odd_docs):
    pieces = pack_documents(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), TOKENIZER, 64, 4).collect()
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start * WIDTH == len(texts.get(p.doc_id, b"")) and p.length * WIDTH == len(p.token_ids)
        texts[p.doc_id] = texts.get(p.doc_id, b"") + bytes(p.token_ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    plain = WordTokenizer(TOKENIZER)
    for r in odd_docs.where("doc_id is not null").collect():
        assert texts[r.doc_id] == plain._plain([r.text or ""])[0] + b"\1\0\0\0"
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64


def test_language_and_toxicity_held_out(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    profiles = language_profiles(docs.where(~held_out))
    found = identify_language(docs.where(held_out), profiles, ("doc_id", "lang"))
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identify_language(odd, profiles).collect()} == {("und", 0.0)}

    model = train_toxicity(docs, labels.where(~held_out))
    scored = score_toxicity(docs, model).join(labels.where(held_out), "doc_id")
    assert scored.select(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.9
    assert score_toxicity(odd, model).agg(F.max("score")).first()[0] < 0.1
    # Insults made up for the test, in disguise.
    assert min(model.probabilities(["you i d i o t", "what an id-iot", "so w0rthless"])) > 0.5


def test_toxicity_of_frequent_words(spark):
    """Made-up texts: one word in English insults, words that begin alike do in another language if frequent."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        text = words(i, 60).split()
        if i % 10 == 0:
            text[7] = "idiot"
        elif i % 10 == 1:
            text[:4] = ["éklump" + "".join(rng.choices("abcdefghij", k=3)) for _ in range(4)]
        elif i % 10 == 2 and i % 4 == 0:
            text = text * 5 + ["éklumpabc"]
        rows.append((i, " ".join(text), int(i % 10 < 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(docs.where("doc_id < 400"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    got = score_toxicity(docs.where("doc_id >= 400"), model).collect()
    assert {r.doc_id for r in got if r.predicted} == {i for i in range(400, 600) if i % 10 < 2}


def test_unlabelled_languages_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select(corpus_pipeline.COLUMNS)
    foreign = ["De regering heeft gisteren besloten dat de nieuwe regels voor het onderwijs pas volgend jaar ingaan.",
               "Hallitus päätti eilen, että uudet koulutusta koskevat säännöt tulevat voimaan vasta ensi vuonna.",
               "Il governo ha deciso ieri che le nuove regole per la scuola saranno introdotte il prossimo anno.",
               "Hükümet dün okullar için yeni kuralların ancak gelecek yıl yürürlüğe gireceğine karar verdi."]
    short = ["the", "of the", "und die"]
    odd = spark.createDataFrame([(-1 - i, t, None, "x", len(t)) for i, t in enumerate(foreign + short)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs.union(odd), sf001).select("doc_id").collect()}
    assert {i for i in kept if i < 0} == {-5, -6, -7}
    assert len(kept) > 0.99 * docs.where("text rlike '[a-z]'").count()


def test_languages_of_one_text_each_are_learned(spark):
    """Made-up languages with letters of their own, one text each, among many texts of another language."""
    rare = [(i, "".join(chr(0x4E00 + 100 * i + k) for k in range(30)), f"x{i}", "s", 30) for i in range(20)]
    docs = spark.range(100, 40_100).selectExpr("id", "'the cat sat'", "'en'", "'s'", "11L") \
        .union(spark.createDataFrame(rare, "doc_id long, text string, lang string, source string, n_chars long")) \
        .toDF(*corpus_pipeline.COLUMNS)
    assert corpus_pipeline.known_language(spark, docs, "").where("doc_id < 100").count() == len(rare)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")


def test_vector_searches(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 8)).astype(np.float32)
    x[7] = x[3]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(400, None, 1), (401, [], 1), (402, [float("nan")] * 8, 1), (403, [None] * 8, 1), (404, [1.0], 1), rows[9]]
    df = vectors(spark, [*rows, *odd])
    near = nearest_neighbours(df, F.col("vec_id") % 50 == 0, k=5, visited=1.0).collect()
    whole = np.floor(64 * x.astype(float)).astype(int)
    best = top_products(df, F.col("vec_id") % 50 == 0, k=5).collect()
    for q in range(0, 300, 50):
        apart = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(1))
        order = [int(i) for i in np.lexsort((np.arange(300), apart)) if i != q][:5]
        assert [r.vec_id for r in sorted((r for r in near if r.query_id == q), key=lambda r: r.rank)] == order
        scores = whole @ whole[q]
        order = [(int(i), int(scores[i])) for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [(r.vec_id, r.score) for r in sorted((r for r in best if r.query_id == q), key=lambda r: r.rank)] == order


def test_main_text():
    page = ('<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><a>Home</a></nav>'
            "<article><h1>Head &amp; line</h1><p>First  part<br>goes on.<p>Short.<div class='ad'>Buy</div>"
            "<p>Last &#233;nd</p><section id=comments><p>Nice!</p></section></article><footer>(c)</footer>")
    assert main_text(page) == "Head & line\nFirst part goes on.\nShort.\nLast énd"
    assert main_text("") == main_text("<nav>Menu</nav>") == ""


ARTICLE = ["A headline", "By someone", "The first paragraph is long enough to count as the body of a page, and goes on.",
           "Short one.", "Milk", "Eggs", "Bread", "Butter", "Salt", "Tea",
           "The last paragraph ends the article after a list, in which no line is a sentence."]


def test_main_text_without_marks():
    """Made-up page in plain elements: a menu of links, one of words, and a line of owners around the article."""
    menu = "".join(f"<li><a href=/{k}>Topic {k}</a></li>" for k in range(8)) + "<div>Home</div><div>News</div>"
    body = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{line}</p>" for line in ARTICLE[1:])
    foot = "<div>Imprint</div><div>&copy; 2024 Some Company. All rights reserved.</div>"
    assert main_text(f"<body><ul>{menu}</ul><div>{body}</div>{foot}</body>").split("\n") == ARTICLE
    assert main_text(f"<body>{menu}{foot}</body>") == ""


def test_main_text_joins_parts_around_adverts():
    parts = ["<p>One half of this article stands before the adverts, and it is the shorter one.</p>",
             "<p>The other half stands behind them. It is longer, since it has another sentence.</p>"]
    page = f"<div>{parts[0]}" + "<div class=ad>Buy this now, it is cheap.</div>" * 6 + f"{parts[1]}</div>"
    wanted = "\n".join(part[3:-4] for part in parts)
    assert main_text(page) == wanted == main_text(f"<article>{page}</article>")


@pytest.mark.parametrize("tag", ["<a ", "<a '", "<div>", "<div class=ad>", "<script ", "<!-- ", "</p "])
def test_unclosed_tags_take_linear_time(tag):
    start = time.perf_counter()
    assert main_text("<p>Some text.</p>" + tag * (1_000_000 // len(tag))) == "Some text."
    assert time.perf_counter() - start < 10


def test_page_columns(spark):
    rows = [(1, "u", "<article><p>Caf\u00e9</article>", "x"), (1, "u", "<article><p>Caf\u00e9</article>", "x"), (None, None, None, None)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [tuple(r) for r in got] == [(1, "u", "Caf\u00e9", 4)] * 2 + [(None, None, "", 0)]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_licences(spark):
    rows = [(1, "Intro line\nLicensed under the Apache License, Version 2.0."), (2, "Released under the MIT License."),
            (3, "He lost his driving licence in May."), (4, None), (5, ""), (6, "plain text")]
    got = {(r.doc_id, r.paragraph): r.family for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, 1): "Apache-2.0", (2, 0): "MIT", (3, 0): "unknown"}


def test_licence_texts_wrapped_at_any_width(spark, sf001):
    """The first paragraph of each known licence text, on one line, wrapped, and as comments, among other texts."""
    rows, wanted = [], {}
    for family, texts in TEXTS.items():
        for width, sign in ((10_000, ""), (40, ""), (60, "# "), (78, " * ")):
            wanted[len(rows)] = family
            rows.append((len(rows), "Made-up title\n\n" + "\n".join(sign + line for line in textwrap.wrap(texts[0], width))))
    others = spark.read.parquet(f"{sf001}/documents.parquet").select(F.lit(-1).cast("long").alias("doc_id"), "text")
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string").union(others)).where("doc_id >= 0")
    assert {r.doc_id: r.family for r in found.collect()} == wanted
    assert scan_licences(others.limit(0)).count() == 0


def test_every_judged_paragraph_is_an_example(spark, monkeypatch):
    """Made-up texts: whatever comes before them, all that could pass for a statement and are none are learned from."""
    from quarterlake.llm import licences
    seen, features = [], licences._features

    def counted(rows):
        if "family" in rows.columns:
            seen.append(rows.where("text like '%public library number%'").count())
        return features(rows)

    monkeypatch.setattr(licences, "_features", counted)
    docs = spark.range(1500).selectExpr("id as doc_id", "if(id < 800, 'plain text', concat('Title\\nA public library number ', id)) as text")
    assert scan_licences(docs).count() == 0
    assert seen == [700]


def test_words_needed():
    """Whichever words a paragraph lacks, it has a needed one as long as it shares enough."""
    needed = set(words_needed(0.7))
    for text in [t for texts in [*NAMES.values(), *TEXTS.values()] for t in texts]:
        found = set(re.split(r"[^\w.-]+|\.(?!\d)", text.lower())) - {""}
        assert len(found - needed) < 0.7 * len(found), text


def test_mixing_meets_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    wanted = {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}
    found = mix_to_targets(docs, train_domains(docs.withColumnRenamed("lang", "domain")), wanted).collect()
    total = sum(r.tokens for r in found)
    for domain, share in wanted.items():
        assert abs(sum(r.tokens * r.rate * r.domains[domain] for r in found) / total - share) < 0.01
    assert len(found) == docs.count() and min(r.rate for r in found) >= 0


def test_mixing_raises_rare_domains(spark):
    """Made-up texts of two domains, one of which has a hundredth of all tokens."""
    rows = [(i, "xyz zyx " * 20 if i % 100 == 0 else "abc cab " * 20, "rare" if i % 100 == 0 else "usual")
            for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = train_domains(docs)
    found = mix_to_targets(docs, model, {"rare": 0.13, "usual": 0.87}).collect()
    share = sum(r.tokens * r.rate * r.domains["rare"] for r in found) / sum(r.tokens for r in found)
    assert abs(share - 0.13) < 0.003
    nothing_rare = mix_to_targets(docs.where("domain = 'usual'"), model, {"rare": 0.5, "usual": 0.5}).collect()
    assert all(r.copies <= 16 for r in nothing_rare) and sum(r.copies for r in nothing_rare) <= 1100


def test_mixing_limits_copies(spark, caplog):
    """Made-up texts: one short text of a domain that is to have a third of all tokens."""
    rows = [(i, "abc cab " * 20, "usual") for i in range(300)] + [(300, "xyz zyx", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    targets = {"rare": 0.33, "usual": 0.67}
    found = mix_to_targets(docs, train_domains(docs), targets, most=5)
    copies = {r.doc_id: r.copies for r in found.collect()}
    assert 4 <= copies[300] <= 5 and 290 <= sum(copies.values()) <= 310
    assert "rare reaches" in caplog.text
    shares = {r.domain: r for r in domain_shares(found, targets).collect()}
    assert shares["rare"].target == 0.33 and shares["rare"].own_share < shares["rare"].share < 0.01


def test_mixing_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "one", None), (2, None, None), (2, None, None)],
                                 "doc_id long, text string, domain string")
    model = train_domains(docs)
    assert [(r.doc_id, r.rate, r.copies) for r in mix_to_targets(docs, model, {"en": 1.0}).orderBy("doc_id").collect()] \
        == [(1, 1.0, 1), (2, 1.0, 1), (2, 1.0, 1)]
    assert mix_to_targets(docs.limit(0), model, {"en": 1.0}).count() == 0


def test_shares_in_reach():
    own, wanted = np.array([0.9, 0.09, 0.01]), np.array([0.2, 0.2, 0.6])
    got = shares_in_reach(own, wanted, 10)
    assert np.allclose(got, [0.455, 0.455, 0.09]) and np.allclose(shares_in_reach(own, own, 10), own)


def test_stages_with_null_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "LANGUAGE_WEIGHTS", {"en": 0.5, "de": 0.5})
    rows = [(i, words(i, 50), ("en", "de")[i % 2], "x", 299) for i in range(4)]
    docs = spark.createDataFrame([*rows, rows[1], (None, words(8, 50), "en", "x", 299), (None, words(9, 50), "de", "x", 299)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [0, 1, 2, 3] and len(kept) == 6
    mixed = corpus_pipeline.mixed_languages(spark, docs, "").collect()
    assert len(mixed) <= 8 and sum(r.doc_id is None for r in mixed) > 0


def test_cuts_keep_replacement_characters(spark):
    """Made-up texts that share a passage, which ends inside a character, and hold U+FFFD themselves."""
    passage = words(11, 40)
    rows = [(1, passage + "\u00e9", "en", "x", 0), (2, "\ufffd begins " + passage + "\u00e8 ends", "en", "x", 0), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert got == {1: passage + "\u00e9", 2: "\ufffd begins  ends", 3: ""}


def test_whole_pipeline(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    pieces = corpus_pipeline.run(spark, sf001).collect()
    used = {r.doc_id for r in pieces}
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert len({groups[i] for i in used}) == len(used) > 0.5 * len(set(groups.values()))
    fill: dict[int, int] = {}
    for r in pieces:
        fill[r.sequence_id] = fill.get(r.sequence_id, 0) + r.length
    assert max(fill.values()) <= 2048
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def peak_bytes(batches) -> tuple[int, int]:
    """The most memory that a task's function takes while it runs, and the most rows it hands over at once."""
    tracemalloc.start()
    rows = max(map(len, batches))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak, rows


def test_passages_are_compared_in_little_memory():
    def parts():
        rng, n = np.random.default_rng(1), repeated_passages.ROWS // 64
        for k in range(64):
            yield *rng.integers(0, 1 << 40, (2, n)), np.full(n, k), np.arange(n), np.zeros(n, np.int64)

    peak, rows = peak_bytes(repeated_passages._collected(parts()))
    assert peak < 120 * repeated_passages.ROWS and rows < repeated_passages.ROWS / 10


def test_large_buckets_are_compared_in_little_memory():
    """A task that gets several full blocks of copies holds the pairs of some of them at a time."""
    block = near_duplicates.BLOCK
    rows = pa.record_batch({"bucket": np.repeat(np.arange(6), block), "block": np.zeros(6 * block, np.int64),
                            "node": np.arange(6 * block), "signature": [bytes(near_duplicates.ROWS * near_duplicates.BANDS)] * 6 * block})
    bounds = near_duplicates.fewest_matches(0.8, 1e-6)
    assert peak_bytes(near_duplicates._best_partners(bounds)(iter([rows])))[0] < 150e6
