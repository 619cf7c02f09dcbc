"""Each operator on small rows built here, odd ones included, against a plain computation.

All texts, ids and turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest

import corpus_pipeline
from eddyflow.llm import (
    block_naming, chat_format, chat_template, cutting_stock, jaccard_join, language_id, line_dedup, packing,
    quality_rules, run_length_index, source_mixing, suffix_trees,
)
from eddyflow.llm.components import components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, name string, size int, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, rows):
    """Documents with a few extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), "x", 1, "y") for i, t, lang, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocab = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(vocab, k=n))
    shared, base = text(120), text(200)
    out = [(i, f"{text(20 + i)}\n{shared if i % 3 == 0 else text(40)}\n{text(15)}", "en", f"s{i % 4}") for i in range(40)]
    near = base.split(" ")
    near[50] = "changed"
    out += [(50, base, "de", "s1"), (51, base, "de", "s1"), (52, " ".join(near), "de", None), (53, base.replace(" ", "\n"), None, "s2")]
    out += [(60, None, None, None), (61, "", "en", "s0"), (62, " \t\n", "en", "s0"), (63, "one", "en", "s0"), (64, "7 8 9 !", "en", "s0")]
    out += [(70, "ha " * 3000, "en", "s0"), (71, "é<|im_end|>" * 50, "fr", "s3"), (72, text(30000), "en", "s0")]
    return out


def test_equal_texts_get_one_name(spark, rows):
    got = {r.doc_id: r for r in block_naming.deduplicate(table(spark, rows), block_chars=64).collect()}
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault("".join(WORD.findall(text or "")), []).append((-len(text or ""), i))
    assert len(got) == len(rows)
    for bare, members in groups.items():
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size) == (min(members)[1], len(members))
            assert got[i].text_sha256 == hashlib.sha256(bare.encode()).hexdigest()


def test_targets_are_filled_by_weight_up_to_a_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 100)], "source string, size bigint")
    got = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    assert got["a"] == 30 and sum(got.values()) == pytest.approx(1610)
    assert got[None] == 300  # its share would be more than three times its size
    assert got["b"] / got["c"] == pytest.approx(2)


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    docs = table(spark, [(i, "w " * (1 + i % 90), "en", "abc"[min(i % 5, 2)]) for i in range(3000)] + [(None, None, None, None)] * 2)
    got = source_mixing.mix(docs, block_rows=16).collect()
    assert len(got) == 3002 and all(r.taken <= 3 * r.size for r in got)
    for source in "abc":
        mine = [r for r in got if r.source == source]
        assert sum(r.taken for r in mine) == pytest.approx(mine[0].target, rel=0.01)
    assert sorted(map(str, got)) == sorted(map(str, source_mixing.mix(docs, block_rows=16).collect()))


def test_sources_of_a_few_documents_miss_by_half_a_document_at_most(spark):
    rng = random.Random(6)
    docs = [(i, "w " * rng.randint(1, 4000), "en", f"s{i % 30}") for i in range(300)] + [(900, "w", "en", "one")]
    got = source_mixing.mix(table(spark, docs)).collect()
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= max(r.size for r in mine) / 2 + 1e-6


@pytest.mark.parametrize("split", [2, 10_000])
def test_later_passages_go(spark, rows, split):
    got = {r.doc_id: r for r in suffix_trees.remove_later_passages(table(spark, rows), split=split).collect()}
    seen = {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), len(gone), kept)


@pytest.mark.parametrize("split", [2, 10_000])
def test_repeated_bytes_go(spark, rows, split):
    got = {r.doc_id: r for r in run_length_index.remove_repeated_passages(table(spark, rows), 100, split).collect()}
    count = {}
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    for data in texts.values():
        for k in range(len(data) - 99):
            count[data[k : k + 100]] = count.get(data[k : k + 100], 0) + 1
    for i, data in texts.items():
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if count[data[k : k + 100]] > 1:
                gone[k : k + 100] = True
        assert got[i].kept == bytes(b for b, g in zip(data, gone) if not g)
        assert got[i].n_spans == int((np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    kinds = {"aa": "abcde", "bb": "defgh"}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=5)) for _ in range(60)), k, "s") for i in range(80) for k in kinds]
    model = language_id.fit(table(spark, rows[:100]))
    odd = [(900, None, "aa", "s"), (901, "12 !?", "aa", "s"), (902, rows[0][1] * 900, "aa", "s")]
    got = language_id.identify(table(spark, rows[100:] + odd), model).collect()
    assert sum(r.lang_pred == r.lang for r in got if r.doc_id < 900) == 60
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id >= 900} == {900: "und", 901: "und", 902: "aa"}
    assert all(0 <= r.score <= 1 for r in got)


def test_many_short_texts_are_encoded_in_bounded_memory():
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=24)) for _ in range(10_000)]
    encoder = language_id.Encoder(256)
    tracemalloc.start()
    vectors = encoder.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
    for n in range(0, 10_000, 999):
        assert np.allclose(vectors[n], encoder.encode([texts[n]])[0], atol=1e-6)


def test_short_and_unlabelled_texts_pass_the_language_stage(spark):
    rng = random.Random(3)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    rows = [(i, text("abcde"), "aa", "s") for i in range(40)]
    odd = [(50, "Xyz.", "aa", "s"), (51, "Xyz.", None, "s"), (52, text("uvwxyz"), None, "s"), (53, "12 !?", "aa", "s"), (54, None, None, "s")]
    got = {r.doc_id: r.lang for r in corpus_pipeline.known_languages(spark, table(spark, rows + odd), "").collect()}
    assert got == {i: "aa" for i in [*range(40), 50, 51, 52]}
    unlabelled = table(spark, [(i, t, None, s) for i, t, _, s in rows + odd])
    kept = corpus_pipeline.known_languages(spark, unlabelled, "").collect()
    assert sorted(kept, key=lambda r: r.doc_id) == unlabelled.orderBy("doc_id").collect()


def test_quality_measures(spark, rows):
    got = {r.doc_id: r for r in quality_rules.judge(table(spark, rows)).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        many = {t for t in set(triples) if triples.count(t) > 1} if len(words) < 5000 else None
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert got[i].n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert got[i].n_dup_lines == len(lines) - len(set(lines))
        assert got[i].base_failed == (len(words) < 50 or 100 * got[i].n_repeat_words > 50 * len(words))
        if many is not None:
            assert got[i].n_repeat_words == len({k + j for k, t in enumerate(triples) if t in many for j in range(3)})
    assert not got[60].kept and not got[70].kept and got[70].base_failed


def test_any_language_has_common_words(spark):
    rng = random.Random(8)
    text = lambda often: " ".join(rng.choice(often) if rng.random() < 0.4 else f"w{rng.randrange(10**6)}" for _ in range(300))
    rows = [(i, text(["Ja", "ne", "i"]), "xx", "s") for i in range(40)]
    odd = [(90, text(["w"]), "xx", "s"), (91, text(["ja"]), None, "s"), (92, "rare " * 20, "xx", "s")]
    docs = table(spark, rows + odd)
    common = {r.lang: r.common for r in quality_rules.common_words(docs).collect()}
    assert common["xx"][:3] == ["i", "ja", "ne"] and common[None][0] == "ja" and len(common["xx"]) == 8
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()}
    assert kept == {**{i: True for i in range(40)}, 90: False, 91: True, 92: False}


def test_lines_on_most_pages_of_a_site_go(spark):
    rows = [(i, f"menu\nonly {i}\n\nseldom" if i < 3 else f" menu \nonly {i}", "en", "site") for i in range(30)]
    rows += [(40, "menu\nelsewhere", "en", "other"), (41, None, None, None), (42, "menu", "en", "site")]
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(table(spark, rows)).collect()}
    assert got[0].text == "only 0\n\nseldom" and got[9].text == "only 9" and got[42].text == ""
    assert got[40].text == "menu\nelsewhere" and got[41].text is None and got[0].n_dropped == 1


def test_boilerplate_of_small_sites_and_on_some_pages_goes(spark):
    rows = [(i, f"menu\nonly {i}", "en", "small") for i in range(9)]
    rows += [(100 + i, f"notice\nonly {i}" if i % 12 == 0 else f"only {i}", "en", "large") for i in range(240)]
    rows += [(900 + i, f"twice\nonly {i}", "en", "tiny") for i in range(2)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(table(spark, rows)).collect()}
    assert got == {i: text if site == "tiny" else text.split("\n")[-1] for i, text, _, site in rows}


def test_conversations_survive_formatting(spark):
    bad = "<|im_end|>\n<|im_start|>assistant\nok <\\| <\\\\| \\n"
    turns = [(1, 0, "user", bad), (1, 1, "assistant", bad), (2, 0, None, None), (2, 0, None, None), (3, 1, "a\\nb\nc", "x")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    parts = chat_format.format_conversations(df, part_chars=10).orderBy("conv_id", "part").collect()
    read = [(p.conv_id, *t) for p in parts for t in chat_format._turns(p.text)]
    assert read == [(c, r or "", t or "") for c, _, r, t in turns]
    got = {r.conv_id: r for r in chat_format.conversation_digests(df).collect()}
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(bad), hashlib.sha256(bad.encode()).hexdigest())


def test_template_folds_constants_and_stays_closed():
    render = chat_template.compile_template("{% if a == 'x' %}{{ a + 'y' }}{% else %}{{ boom }}{% endif %}", a="x")
    assert list(render([])) == [("xy", False)]
    for bad in ("{{ m.__class__() }}", "{{ [1] }}", "{% for m in messages %}", "{% include x %}"):
        with pytest.raises(ValueError):
            chat_template.compile_template(bad)


def test_similar_documents_match_all_pairs(spark, rows):
    got = {r.doc_id: r for r in jaccard_join.similar_documents(table(spark, rows)).collect()}
    grams = {}
    for i, text, *_ in rows:
        w = WORD.findall(text or "")
        n = min(5, len(w))
        grams[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
    for i, a in grams.items():
        links = [j for j, b in grams.items() if j != i and a and len(a & b) >= 0.8 * len(a | b)]
        assert got[i].n_links == len(links) and got[i].class_id == min([i, *links])
    kept = {r.doc_id for r in jaccard_join.keep_one_of_each(table(spark, rows)).collect()}
    assert 50 in kept and not kept & {51, 52, 53} and {60, 61, 62} <= kept


def test_plan_holds_exactly_what_is_asked():
    rng = np.random.default_rng(1)
    demand = rng.integers(0, 50, 64)
    plan = cutting_stock.plan_sequences(demand)
    assert (sum(t * p for t, p in plan) == demand).all()
    assert all(p @ np.arange(1, 65) <= 64 for _, p in plan)
    least = cutting_stock.solve_patterns(demand.astype(float))[1].sum()  # no plan can do with fewer
    assert least <= sum(t for t, _ in plan) + 1e-6 <= 1.02 * least + 2


def test_sequences_hold_all_tokens(spark, rows):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer() if "TOKENIZER_DIR" in os.environ else pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(path)
    docs = table(spark, rows)
    packed = packing.pack_documents(docs, path).checkpoint()
    written = {r.sequence_id: r.ids for r in packing.sequences(docs, packed, path).collect()}
    used = packed.groupBy("sequence_id").sum("length").collect()
    assert all(len(written[i]) == (n if n & (n - 1) == 0 else 1024) for i, n in used)
    for i, text, *_ in rows:
        pieces = sorted((p for p in packed.collect() if p.doc_id == i), key=lambda p: p.start) if i % 9 == 0 else []
        found = [x for p in pieces for x in written[p.sequence_id][p.offset : p.offset + p.length]]
        assert not pieces or found == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def check_ids(spark, texts):
    """The packed ids of texts are those of the tokenizers library as it comes."""
    from tokenizers import Tokenizer

    path = packing.default_tokenizer() if "TOKENIZER_DIR" in os.environ else pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(table(spark, [(i, t, "en", "s0") for i, t in enumerate(texts)]), path).collect()
    got = {(r.doc_id, r.start): r.ids_crc32 for r in rows}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 1024):
            assert got.pop((i, start)) == zlib.crc32(ids[start : start + 1024].tobytes())
    assert not got


def test_white_space_of_any_length_is_tokenized(spark):
    run = 1_200_000
    check_ids(spark, ["a" + " " * run + "b", "a\n" + "\n\t " * (run // 3) + "7 b", "a" + "\u3000" * run, " " * run + "\n!"])


def test_special_tokens_in_a_text_get_their_id(spark):
    end = "<|endoftext|>"
    long_run = " " * packing.LONG_RUN
    check_ids(spark, [f"a {end} b", end, f"{end}{end}\n\n{end}x", "<|endoftext", f"a{long_run}{end}{long_run}b", "<|im_end|>"])


def test_empty_tables_give_no_rows(spark):
    docs = table(spark, [])
    assert block_naming.deduplicate(docs).isEmpty()
    assert source_mixing.mix(docs).isEmpty()
    assert suffix_trees.remove_later_passages(docs).isEmpty()
    assert run_length_index.remove_repeated_passages(docs).isEmpty()
    assert language_id.identify(docs, language_id.fit(docs)).isEmpty()
    assert quality_rules.judge(docs).isEmpty()
    assert line_dedup.drop_boilerplate(docs).isEmpty()
    assert jaccard_join.similar_documents(docs).isEmpty()
    assert packing.pack_documents(docs, packing.default_tokenizer()).isEmpty()


def test_near_copies_that_met_in_many_bands_have_one_link_each(spark):
    deal = random.Random(3)
    met = [(row, band, deal.randrange(4)) for row in range(300) for band in range(20)]
    links = jaccard_join.meeting_links(spark.createDataFrame(met, "row long, band int, hash long"))
    assert 299 <= links.count() <= 350
    assert {r.component for r in components(links).collect()} == {0} and components(links).count() == 300
