"""Languages, shards, pages, fingerprints, the pipeline and empty tables."""

from __future__ import annotations

import itertools
import random
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from cellarlens.llm import (automaton, fingerprints, huffman, langid, ngram_join, packing, sharding, substrings,
                            vector_graphs, wrappers)
from tests.llm.corpora import SCHEMA, odd_texts, rows, sentences


def test_a_word_is_scored_over_all_segmentations():
    chance = {" ": 0.1, "a": 0.2, "b": 0.1, " a": 0.05, "ab": 0.3, "aba": 0.15}
    scorer = langid.Scorer(["x"], [(p, [c]) for p, c in chance.items()], 100)
    text, total = " abab", 0.0
    for cuts in itertools.product([0, 1], repeat=len(text) - 1):
        edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(text)]
        total += np.prod([chance.get(text[a:b], 0.0) for a, b in zip(edges, edges[1:])])
    assert scorer.forward(["abab"])[0, 0] == pytest.approx(np.log(total))
    assert np.isfinite(scorer.forward(["ab" * 2000, "z", "abab"])).all()


def test_languages_of_held_out_texts(spark):
    # two invented languages that differ in their syllables only
    rng = random.Random(3)
    syllables = {"xa": ["lo", "mi", "ra", "te"], "xb": ["sch", "ung", "eit", "ver"]}
    word = lambda lang: "".join(rng.choices(syllables[lang], k=rng.randint(1, 4)))
    table = [(i, " ".join(word(lang) for _ in range(12)), lang, "s", 0, 1, "x") for i, lang in enumerate(["xa", "xb"] * 40)]
    odd = rows({900: None, 901: "", 902: "12 !!"}, "xa") + [(903, table[0][1], None, None, None, None, None)]
    docs = spark.createDataFrame(table + odd, SCHEMA)
    found = {r["doc_id"]: r for r in langid.identify(docs, langid.fit(docs.where("doc_id < 40"))).collect()}
    assert all(found[i]["lang_pred"] == lang and 0 <= found[i]["score"] <= 1 for i, _, lang, *_ in table)
    assert all((found[i]["lang_pred"], found[i]["score"]) == (langid.UNKNOWN, 0.0) for i in (900, 901, 902))
    assert found[903]["lang_pred"] == "xa"


def test_shards_are_even_and_rebalancing_moves_little(spark, tmp_path):
    texts = odd_texts() | {i: "x" * (i * 37 % 900) for i in range(100, 700)}
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    found = sharding.shard_documents(docs, shards=4).toPandas()
    loads = found.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() <= 2 and len(found) == len(texts)
    assert found["size"].sum() == sum(len((t or "").encode()) + 1 for t in texts.values())
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    before = {slot: slot % 4 for slot in range(400)}
    sizes = {slot: 100 for slot in range(400)} | {0: 900}
    after = sharding.edit_map(sizes, 4, before)
    assert sum(before[s] != after[s] for s in before) <= 8
    first = sharding.rebalance(spark.createDataFrame([(s, 100) for s in range(8)], "virtual_slot int, bytes long"), str(tmp_path / "m"), 2)
    second = sharding.shard_documents(docs, shards=2, map_path=str(tmp_path / "m"))
    assert first.count() == 8 and {r["map_version"] for r in second.collect()} == {2}


PAGE = ("<html><head><title>t</title><script>x='</p>'</script></head><body><nav><ul><li>menu {0}</ul></nav>"
        "<div class='cookie-notice'>accept</div><{1}><h1>Title {0}</h1><p>First &amp; <b>bold<br>line {0}<p>Same everywhere"
        "<div class='comments'><p>reader says</div></{1}><aside>more</aside><form>mail</form><footer>&copy; {0}</footer>")


@pytest.mark.parametrize("container", ["article", "div"])
def test_main_text_of_pages(spark, container):
    pages = [(i, f"https://h.example/{i}", PAGE.format(f"n{i} " * 9, container), "x") for i in range(8)]
    pages += [(20, "https://lone.example/", PAGE.format("n", container), "x"), (21, None, None, "x"), (22, "https://h.example/", "", "x"),
              (23, "https://h.example/b", "<p>a <", "x")]
    found = {r["page_id"]: r["text"] for r in wrappers.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string, path string")).collect()}
    for i in range(8):
        name = " ".join([f"n{i}"] * 9)
        assert found[i] == f"Title {name}\n\nFirst & bold line {name}\n\nSame everywhere"
    assert found[20] == "Title n\n\nFirst & bold line n\n\nSame everywhere"
    assert (found[21], found[22], found[23]) == ("", "", "a <")


def texts_of_host(spark, page: str) -> list[str]:
    """The main texts of eight made-up pages of one host and of a page alone on its host."""
    pages = [(i, f"https://{'h' if i < 8 else 'lone'}.example/{i}", page.replace("#", f"n{i} " * 9)) for i in range(9)]
    found = wrappers.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    return [r["text"].replace(" ".join([f"n{r['page_id']}"] * 9), "#") for r in found.orderBy("page_id").collect()]


@pytest.mark.parametrize("wrap", ["form", "div class='content with-sidebar'", "div class='no-sidebar'", "div class='widget'", "div id='header'"])
def test_text_inside_marked_elements_is_kept(spark, wrap):
    page = (f"<body><{wrap}><nav>menu</nav><div class='entry-header'><h1>Title #</h1></div><p>First #<p>Second #"
            f"<div class='comments'>reader</div></{wrap.split()[0]}><footer>end</footer>")
    assert set(texts_of_host(spark, page)) == {"Title #\n\nFirst #\n\nSecond #"}


@pytest.mark.parametrize("page, text", [
    ("<div>Site</div><div><h1>Title #</h1><div>Intro #</div><div>Body # # # #</div></div>", "Title #|Intro #|Body # # # #"),
    ("<div>Site</div><h1>Title #</h1><p>Before #<table><tr><td># # # # #</table><p>After #", "Title #|Before #|# # # # #|After #"),
    ("<section>Site</section><section><p>First #</section><section>Terms</section>", "First #"),
    ("<section>Site</section><section><p>First #</section><section><p>Second # # #</section>", "First #|Second # # #"),
    ("<div>Site</div><p>Teaser #</p><article><h1>Title #</h1><p>Body # # # #</article>", "Title #|Body # # # #"),
])
def test_all_varying_text_is_kept_and_template_text_is_not(spark, page, text):
    assert set(texts_of_host(spark, f"<body>{page}")[:8]) == {text.replace("|", "\n\n")}


def test_fingerprints_of_edited_and_next_texts(spark):
    texts = odd_texts() | {i: sentences(i, 200) for i in range(100, 140)}
    found = {r["doc_id"]: r for r in fingerprints.compare_with_next(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    order = sorted(texts, reverse=True)
    for i, following in zip(order, [*order[1:], order[0]]):
        text, third = texts[i] or "", len(texts[i] or "") // 3
        changed = text[:len(text) - third] + (texts[following] or "")[:third]
        assert found[i]["edited_sha256"] == sha256(changed.encode()).hexdigest()
        if i >= 101:
            assert found[i]["near_edited"] > 0.3 > found[i]["near_next"]
    assert found[6]["fingerprint"] == found[7]["fingerprint"] and found[7]["near_next"] == 1
    assert found[1]["fingerprint"] == found[2]["fingerprint"]


def test_small_minima_stay_apart():
    # texts of a million phrases have minima of a few thousand
    assert len(np.unique(fingerprints.shortened(np.arange(4096, dtype=np.uint32)))) > 3900


def test_equal_passages_get_equal_phrases():
    passage = sentences(9, 300)
    texts = [passage, "zz " + passage, sentences(8, 5) + " " + passage]
    symbols = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
    names, ends = fingerprints.parse(symbols, np.append(0, np.cumsum([len(t) for t in texts])))
    sets = [set(names[a:b].tolist()) for a, b in zip(ends, ends[1:])]
    assert all(len(sets[0] & s) >= len(sets[0]) - 3 for s in sets[1:])


def test_pipeline_keeps_clean_documents(spark):
    texts = odd_texts() | {i: f"clean {sentences(i, 40)}" for i in range(100, 110)}
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    left = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left.append(stage(spark, left[-1], ""))
        assert left[-1].columns == docs.columns
    language, near, passages = ({r["doc_id"]: r["text"] for r in df.collect()} for df in left[1:])
    assert set(texts) - set(language) == {1, 2, 3, 14}
    assert set(language) - set(near) == {5, 7, 8, 16, 20}
    assert set(passages) == set(near) and passages[13] == "" and all(passages[i] == texts[i] for i in [9, *range(100, 110)])
    assert corpus_pipeline.pack_sequences(spark, left[-1], "").select("doc_id").distinct().count() == len(near)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for job in (packing.packed_documents, sharding.shard_documents, automaton.encode_documents, ngram_join.similar_texts,
                substrings.remove_repeated, fingerprints.compare_with_next, lambda d: langid.identify(d, langid.fit(d))):
        assert job(docs).count() == 0
    assert vector_graphs.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert wrappers.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_empty_token_files(spark, tmp_path):
    huffman.write_token_files(spark.createDataFrame([], SCHEMA), str(tmp_path / "f"))
    assert huffman.read_token_files(spark, str(tmp_path / "f")).count() == 0
