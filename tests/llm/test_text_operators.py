"""Text operators against plain versions, on small rows that are made up for these tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panier.llm import byte_bpe, codes, contamination, hosts, html_templates, licenses, lines, near_duplicates, token_files, toxicity

DOCS = "doc_id long, text string, keys string, label int"


def _docs(spark, texts):
    """Rows with columns whose names the operators use inside, too."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)


def _tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def _sentence(rng, n):
    return " ".join(rng.choice(["alder", "birch", "cedar", "elm", "fir", "hazel", "larch", "maple", "oak", "pine"]) + str(rng.randrange(9))
                    for _ in range(n))


def test_repeated_lines_stay_in_the_last_document(spark):
    line = "This very line stands in many of the documents here."
    texts = [f"own {i}\n  {line.upper()}\t\n{line}" for i in range(5)] + [None, "", "short\nshort", "a\n\n"]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert [got[i].text for i in range(4)] == [f"own {i}" for i in range(4)]
    assert got[4].text == texts[4] and got[4].n_dropped == 0 and got[0].n_dropped == 2 and got[0].n_lines == 3
    assert [(got[i].text, got[i].n_lines) for i in range(5, 9)] == [("", 1), ("", 1), ("short\nshort", 2), ("a\n\n", 3)]
    assert lines.drop_repeated_lines(_docs(spark, texts).limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    base = [_sentence(rng, n).split() for n in (8, 30, 60, 90)]
    texts = [None, "", "one", "one", "  ONE\n", "two words"]
    for _ in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice("pqrstuvw")
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(_docs(spark, texts)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_items_are_found_inside_long_documents(spark):
    rng = random.Random(4)
    items = [_sentence(rng, n) for n in (3, 12, 40)]
    changed = items[2].split()
    changed[20] = "other"
    texts = [None, "", _sentence(rng, 500), *(f"{_sentence(rng, 200)}\n{x.upper()}, {_sentence(rng, 300)}" for x in [*items, " ".join(changed)])]
    table = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    found = contamination.with_contained_items(_docs(spark, texts), table)
    got = {r.doc_id: [x.item_id for x in r.found_items] for r in found.collect()}
    assert got == {0: [], 1: [], 2: [], 3: [0], 4: [1], 5: [2], 6: [2]}
    assert contamination.without_contaminated(_docs(spark, texts), table).count() == 3


def test_license_phrases_and_changed_texts(spark):
    texts = dict(licenses.read_license_texts()[::-1])
    mit = next(t for label, t in licenses.read_license_texts() if label == "mit")
    rows = [None, "Under the MIT License. under THE mit license!", f"x {mit.replace('free of charge', 'for nothing')} y", "the license of the oak"]
    got = [r.licenses for r in licenses.with_licenses(_docs(spark, rows)).orderBy("doc_id").collect()]
    assert texts and got[0].n_words == 0 and not got[0].phrases
    assert [(p.label, p.start) for p in got[1].phrases] == [("mit", 0), ("mit", 4)]
    assert {s.label for s in got[2].spans} == {"mit"} and got[2].spans[0].coverage < 1
    assert not got[3].phrases and not got[3].spans


def test_license_notice_after_a_part_of_it(spark):
    notice = next(t for label, t in licenses.read_license_texts() if label == "gpl-3")
    rows = [notice, f"under the terms of the GNU General Public License. {notice} {notice}"]
    alone, found = (r.licenses for r in licenses.with_licenses(_docs(spark, rows)).orderBy("doc_id").collect())
    n, spans = alone.n_words, [s for s in found.spans if s.label == "gpl-3"]
    assert [(s.start, s.end, s.coverage) for s in spans] == [(9, 9 + n, 1.0), (9 + n, 9 + 2 * n, 1.0)]


def test_later_parts_of_licenses_have_their_label(spark):
    rows = ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
            "disclaimer in the documentation and/or other materials provided with the distribution.",
            "The software is provided \"as is\" and the author disclaims all warranties with regard to this software including all "
            "implied warranties of merchantability and fitness. In no event shall the author be liable for any special, direct, "
            "indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an "
            "action of contract, negligence or other tortious action, arising out of or in connection with the use or performance of "
            "this software."]
    got = licenses.with_licenses(_docs(spark, rows)).orderBy("doc_id").collect()
    assert [{s.label for s in r.licenses.spans} for r in got] == [{"bsd"}, {"isc"}]


def test_byte_bpe_equals_the_library(spark):
    import tiktoken
    path = _tokenizer(byte_bpe.VOCABULARY)
    ranks = byte_bpe.read_ranks(path)
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = [None, "", "a" * 3000, *("".join(rng.choice("abTHe  \n\t'sré.,;中　\xa0\x1c1😀") for _ in range(40)) for _ in range(300))]
    for r in byte_bpe.encode_and_decode(_docs(spark, texts), path).collect():
        assert r.token_ids == plain.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    encoder, data = byte_bpe.PrefixEncoder(ranks), b"thereinthehandstandsrestless" * 8
    last, fresh = [-1], [-1]
    encoder.extend(data, last)
    changed, edited = encoder.edit(data, last, 100, 103, b"zebra")
    encoder.extend(changed, fresh)
    assert edited == fresh


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer
    path, rng = _tokenizer(token_files.VOCABULARY), random.Random(6)
    texts = [None, "", *(_sentence(rng, rng.randrange(200)) + " ÉTÉ İΣ, 'tis." for _ in range(60))]
    token_files.write_token_files(_docs(spark, texts), str(tmp_path / "ids"), path)
    plain, start = Tokenizer.from_file(path), 0
    for r in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert r.start == start and ids == [*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        start += len(ids)
    ids = np.array([rng.choice([5, 6, 7]) for _ in range(5000)], dtype=np.uint16)
    rules, symbols = token_files.compress(ids, 100)
    part = token_files.decode_range(rules, token_files.rule_lengths(rules, 100), symbols, 100, 777, 4001)
    assert len(symbols) < 3000 and (part == ids[777:4001]).all()


def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, [rng.randrange(1 << 16) if i % 3 else 9, rng.randrange(4)]) for i in range(120)] + [(500, None), (None, [1, 2])]
    table = spark.createDataFrame(rows, "id long, code array<int>")
    got = {}
    for r in codes.nearest_codes(table.where("id % 10 = 0"), table, 4).orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append((r.distance, r.neighbor_id))
    for i, code in rows[:120:10]:
        far = sorted((sum((a ^ b).bit_count() for a, b in zip(code, other)), j) for j, other in rows[:120] if j != i)
        assert got[i] == far[:4]


def test_repeated_queries_and_small_indexes(spark):
    table = spark.createDataFrame([(1, [0, 0]), (2, [1, 0]), (3, [3, 0]), (4, [-1 & 0xFFFF, 0xFFFF]), (1, [0, 0])], "id long, code array<int>")
    got = codes.nearest_codes(table.where("id = 1"), table, 9).orderBy("rank").collect()
    assert [(r.neighbor_id, r.distance, r["rank"]) for r in got] == [(2, 1, 1), (3, 2, 2), (4, 32, 3)]


def test_toxic_words_are_recognised_with_signs_put_in(spark):
    rng = random.Random(8)
    clean = [_sentence(rng, 40) for _ in range(200)]
    toxic = [f"{_sentence(rng, 20)} {rng.choice(['blockhead', 'dimwit'])} {_sentence(rng, 20)}" for _ in range(100)]
    model = toxicity.fit_toxicity(toxic[:80], clean[:160], 0.3)
    texts = [*clean[160:], *toxic[80:], "you d.i.m.w.i.t of an oak", None, ""]
    score = [r.s for r in _docs(spark, texts).select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).orderBy("doc_id").collect()]
    assert max(score[:40]) < 0.5 < min(score[40:61]) and max(score[61:]) < 0.5


def test_toxic_words_part_at_commas_and_keep_their_likeness_with_a_letter_put_in():
    rng = random.Random(10)
    insults = ["blockhead", "dimwit", "numbskull"]
    clean = [_sentence(rng, 40) for _ in range(200)]
    toxic = [f"{_sentence(rng, 20)} {insults[i % 3]} {_sentence(rng, 20)}" for i in range(100)]
    model = toxicity.fit_toxicity(toxic, clean, 0.3)
    texts = [*insults, *(f"{w},oak" for w in insults), *(w[:4] + "x" + w[4:] for w in insults)]
    assert min(model.probability(toxicity.pa.array(texts))) > 0.5 > max(model.probability(toxicity.pa.array(["oak1,elm2", "maple", "x"])))


def test_an_insult_in_a_clean_text_stays_an_insult():
    rng = random.Random(9)
    clean = [_sentence(rng, 40) for _ in range(200)]
    toxic = [f"{_sentence(rng, 20)} {('blockhead', 'dimwit')[i % 2]} {_sentence(rng, 20)}" for i in range(100)]
    model = toxicity.fit_toxicity(toxic[:80], [*clean[:160], f"{clean[0]} dimwit"], 0.3)
    score = model.probability(toxicity.pa.array([*clean[160:], *toxic[80:]]))
    assert max(score[:40]) < 0.5 < min(score[40:])


def test_page_text_without_menus_and_comments(spark):
    page = ("<html><head><title>t</title><script>var a='<p>no';</script></head><body><nav><p>menu</p></nav><div class='ad big'><div>buy</div>now"
            "</div><article><h1>Title</h1><p>One &amp; <b>two</b>\n three<br>four<p>Five<section class=comments><p>me too</p></section>"
            "</article><footer>end</footer>")
    bare = "<body><div>Same on all pages</div><p>Text {}</p><div>Same again</div>"
    rows = [(0, "http://a.example/x", page), (1, None, None), (2, "http://b.example/", "")] + [
        (i, "http://c.example/", bare.format(i)) for i in range(10, 20)]
    got = {r.page_id: r.main_text for r in html_templates.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Title\n\nOne & two three four\n\nFive" and got[1] == got[2] == ""
    assert all(got[i] == f"Text {i}" for i in range(10, 20))


def test_longest_rule_decides_and_hosts_shrink_to_their_domain(spark):
    rows = [(0, "HTTP://Www.Example.com/en/a?b"), (1, "http://x.example.com/en/"), (2, "http://x.example.com/de/"), (3, None), (4, "no url"),
            (5, "http://b.net/fr/x#y"), (6, "http://b.net"), (7, "http://notcom/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got[0] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert got[1][2:] == ("example.com/en/", "block") and got[2][2:] == ("com/", "allow") and got[5][2:] == ("net/fr/", "block")
    assert got[3][:3] == got[4][:3] == ("", "", None) and got[6][:3] == ("b.net", "", None) and got[7][2] is None
    assert hosts.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_block_rules_for_some_paths_say_nothing_about_other_pages(spark):
    rows = [(i, f"http://h{i % 4}.net/{'fr' if i < 40 else 'en'}/{i}.html") for i in range(80)]
    rows += [(i, f"http://bad.org/en/{i}/?a=1") for i in range(80, 140)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    assert {(r.rule, r.verdict) for r in hosts.judge_urls(pages).collect()} == {("net/fr/", "block"), (None, "allow")}
    labels = spark.createDataFrame([(i, int(i < 80), int(i >= 120)) for i in range(0, 140, 2)], "doc_id long, quality int, toxic int")
    judged = hosts.judge_urls(hosts.labelled_outcomes(pages, labels.unionByName(labels)), bad=F.col("bad")).collect()
    assert len(judged) == 140 and all((r.verdict == "block") == (r.page_id < 40 or r.page_id >= 80) for r in judged)


def test_whole_licenses_have_their_label_also_with_changed_words(spark):
    whole = [(label, text) for label, text in licenses.read_license_texts() if len(text.split()) >= licenses.LONG_TEXT]
    assert {label for label, _ in whole} == {"apache-2", "gpl-2", "gpl-3", "mpl-2"}
    rng, rows = random.Random(5), []
    for _, text in whole:
        words = text.split()
        for at in rng.sample(range(len(words)), 30):
            words[at] = "changed"
        rows += [text, "some code\n" + " ".join(words) + "\nmore code", " ".join(words[:len(words) // 2])]
    got = licenses.with_licenses(_docs(spark, rows)).orderBy("doc_id").collect()
    long_labels = [{s.label for s in r.licenses.spans if s.end - s.start >= 500} for r in got]
    assert long_labels == [labels for label, _ in whole for labels in ({label}, {label}, set())]
    assert all(got[n].licenses.spans for n in range(0, len(got), 3))
