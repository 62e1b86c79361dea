"""Text operators against the tokenizer libraries, brute force and round trips on small made-up texts."""

import pickle
import os
import re
import tracemalloc
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from radarwatch.llm import (bpe_codec, jaccard, licences, main_text, mixing, quality, token_counts, token_store,
                            topk, toxicity)

ODD_TEXTS = [
    None, "", " ", "\n\t ", "one", "The  quick brown fox,\n\njumps over   the lazy dog.", "It's 'S I'll 12345 ½² don't",
    "Ünï cödé ééé 日本語テスト 😀😀 é ́x", "<|endoftext|> a<|endoftext|><s></s><unk>", "▁ lit▁▁eral", "a" * 5000, "ab " * 3000,
    "\x1c\x1d x\x85y\xa0z　w \x00", " " * 70 + "end ", "x.,y ABC. abc, Abc", "ΑΣ ΑΣ. İ ǅ",
]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def docs_of(spark, rows):
    """Documents with a column that clashes with names the operators use inside."""
    return spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, lang string, source string, size string")


def odd_docs(spark):
    rows = [(i, t, "en", "s") for i, t in enumerate(ODD_TEXTS)]
    return docs_of(spark, rows + [(5, ODD_TEXTS[5], None, None), (5, "another text", "en", None), (None, "no id", "en", "s")])


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_token_counts_equal_the_library(spark, tokenizers):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    docs = odd_docs(spark)
    got = Counter(map(tuple, token_counts.token_counts(docs, f"{tokenizers}/piece_bpe_32k.model", limit=100).collect()))
    expected = Counter()
    for r in docs.collect():
        n = len(model.encode(r.text or ""))
        expected[r.doc_id, len((r.text or "").encode()), n, n > 100] += 1
    assert got == expected


def test_encoding_equals_the_library_and_decodes(spark, tokenizers):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    docs = odd_docs(spark)
    got = Counter((r.doc_id, r.n_tokens, bytes(r.ids), r.decoded) for r in bpe_codec.encode_documents(docs, f"{tokenizers}/byte_bpe_50k.json").collect())
    expected = Counter()
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        expected[r.doc_id, len(ids), np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)] += 1
    assert got == expected


def test_store_keeps_ids_order_and_positions(spark, tokenizers, tmp_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    docs, path = odd_docs(spark), str(tmp_path / "store")
    token_store.write_store(docs.repartition(4), path, f"{tokenizers}/word_bpe_49k.json", end_id=1)
    found = token_store.read_store(spark, path).join(token_store.segment_starts(spark, path), ["part", "segment"]).collect()
    found.sort(key=lambda r: r.segment_start + r.place)
    stored = [(r.doc_id, bytes(r.ids)) for r in found]
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    assert stored == [(r.doc_id, np.array(library.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()) for r in rows]
    position = 0
    for r in found:
        assert r.segment_start + r.place == position
        position += len(r.ids) // 4


@pytest.mark.parametrize("n", [1, 2, 127, 129, 5000, token_store.BLOCK_IDS + 3])
def test_coded_segments_round_trip_and_notice_damage(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(0, 49_407).astype(np.uint32)
    row = token_store.pack_segment(0, 0, [(1, ids)]).to_pylist()[0]
    assert (token_store.unpack_segment(row) == ids).all()
    row["checkpoints"][0][-1] ^= 1
    with pytest.raises(ValueError):
        token_store.unpack_segment(row)


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li>Menu<li>More</ul></nav><div class="cookie-notice">We use cookies</div>{article}
<div id="comments"><p>First!</p></div><aside>Also read</aside><form>Mail <input name=x></form><footer>&copy; us</footer></body></html>"""


def test_main_text_keeps_the_article_only():
    article = "<article><h1>Head &amp; title</h1><p>First  <b>bold</b>\n line<br>second<p>Short.<!-- no --><div class='ad'>Buy</div><p>a &lt; b &#233;</article>"
    text = "Head & title\nFirst bold line\nsecond\nShort.\na < b é"
    assert main_text.main_text(PAGE.replace("{article}", article)) == text
    assert main_text.main_text(PAGE.replace("{article}", article.replace("article>", "div>"))) == text
    assert [main_text.main_text(x) for x in (None, "", "<p>", "<script>x", "plain")] == ["", "", "", "", "plain"]


def test_main_text_joins_all_parts_of_a_body():
    assert main_text.main_text("<div><p>A</p></div><div><p>B</p></div>") == "A\nB"
    rows = "".join(f"<section><table><tr><td>Cell {i}</td></tr></table></section>" for i in range(5))
    assert main_text.main_text(f"<body>{rows}</body>") == "\n".join(f"Cell {i}" for i in range(5))
    long = "Some running text that goes on for a while. " * 5
    page = f"<div><p>{long}</p><aside>Buy</aside><p>Short.</p><aside>Buy</aside><p>{long}</p></div>"
    assert main_text.main_text(page) == f"{long.strip()}\nShort.\n{long.strip()}"


def test_windows_decide_inside_articles_too():
    links = "".join(f"<li><a href=x>Other page {i}</a>" for i in range(5))
    page = "<article><h1><a href=x>Title</a></h1><p>Text with a <a href=x>link</a>.</p><ul>{}</ul><p>More text.</p></article>"
    assert main_text.main_text(page.replace("{}", links)) == "Title\nText with a link.\nMore text."


def test_names_of_elements_do_not_hide_the_text():
    text = "Some running text that goes on for a while."
    for name in ("content has-sidebar", "elementor-widget-text-editor", "widget"):
        page = f"<div class='entry-header'><h1>Title</h1></div><div class='{name}'><p>{text}</p><p>{text}</p></div><div class='ad'>Buy</div>"
        for whole in (page, f"<article>{page}</article>"):
            assert main_text.main_text(whole) == f"Title\n{text}\n{text}"


def test_comments_never_make_the_text():
    comments = "".join(f"<div class=comment><p>A reader's long remark number {i} about all of this.</p></div>" for i in range(6))
    for around in ("<div id='comments'>{}</div>", "<section class='comments-area'>{}</section>", "{}"):
        for article in ("<article><p>One line.</p>{}</article>", "<article><p>One line.</p></article>{}", "<div><p>One line.</p></div>{}"):
            assert main_text.main_text(article.replace("{}", around.replace("{}", comments))) == "One line."


def test_reference_lists_stay_in_an_article():
    references = "".join(f"<li><a href='https://example.org/{i}'>Source {i}</a></li>" for i in range(8))
    page = f"<article><p>Text.</p><h2>References</h2><ul>{references}</ul></article>"
    assert main_text.main_text(page) == "\n".join(["Text.", "References", *(f"Source {i}" for i in range(8))])


def test_broken_markup_is_read_once():
    import time
    assert main_text.main_text("<p title=it's>It's here.</p><p class=\"a'b\">And there.</p>") == "It's here.\nAnd there."
    for page in ("<a b" * 250_000, "<b>x" * 250_000, "<div>x" * 150_000, "<b></i>" * 150_000, "<!" * 500_000, "<p a='" * 160_000, "<p>word</p>" * 90_000):
        start = time.process_time()
        main_text.main_text(page)
        assert time.process_time() - start < 20, page[:8]


def test_stretches_equal_plain_window_sums():
    rng = np.random.default_rng(9)
    for _ in range(300):
        lengths = (rng.integers(0, 9, int(rng.integers(0, 30))) * (rng.random(1) < rng.random(30)[0])).tolist()
        sums = [sum(lengths[max(0, i - main_text.WINDOW + 1):i + 1]) for i in range(len(lengths) + main_text.WINDOW)]
        covered = {i for i, total in enumerate(sums) if total}
        found = main_text.stretches(lengths)
        assert {i for start, end in found for i in range(start, end + main_text.WINDOW - 1)} == covered


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(list("abcdefghij"), 3 + int(rng.integers(1, 60)))) for _ in range(12)]
    texts = [None, "", "  ", "one two", "ONE  two", "x"]
    for b in base:
        w = b.split()
        for _ in range(12):  # near copies with a few words changed, added or left out
            v = list(w)
            for _ in range(int(rng.integers(0, 3))):
                v[int(rng.integers(len(v)))] = str(rng.choice(["k", "l", "a b", ""]))
            texts.append(" ".join(v))
    shared = " ".join(f"w{i}" for i in range(40))  # a passage that many texts share
    texts += [shared + " " + " ".join(f"d{k}x{i}" for i in range(30)) for k in range(40)] + [shared] * 30
    sets = []
    for t in texts:
        w = words((t or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = jaccard.similar_groups(docs_of(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_words_hash_alike_wherever_they_stand():
    # Made-up text with a word longer than the pieces that are hashed at a time.
    text = "Wort\tEnde\n" * 40_000 + "x" * (2 * jaccard.CHUNK) + " \u00e4b wort "
    hashes = jaccard.word_hashes(text)
    assert len(hashes) == len(text.split()) and len(set(hashes.tolist())) == 4
    assert hashes[0] == hashes[79_998] == hashes[-1] == jaccard.word_hashes("WORT")[0]
    assert len(jaccard.word_hashes(None)) == len(jaccard.word_hashes(" \t ")) == 0


def test_sketches_never_rule_out_similar_sets():
    rng = np.random.default_rng(3)
    similar = passed = 0
    for _ in range(2000):
        a = np.unique(rng.integers(0, 1 << 63, rng.integers(1, 400)).astype(np.uint64))
        other = rng.integers(0, 1 << 63, rng.integers(0, len(a) // 3 + 1)).astype(np.uint64)
        b = np.unique(np.concatenate([a[rng.integers(0, len(a) // 3 + 1):], other]))
        common = len(np.intersect1d(a, b))
        link = 100 * common >= jaccard.PERCENT * (len(a) + len(b) - common)
        near = jaccard.may_be_similar(len(a), jaccard.sketch(a), len(b), jaccard.sketch(b))
        assert near or not link
        similar, passed = similar + link, passed + near
    assert 0 < similar <= passed < 1500


def test_small_sets_list_subsets_only_while_that_is_cheap():
    assert jaccard.choose_boundary({n: 10 for n in range(1, 40)}) == 13
    assert jaccard.choose_boundary({}) == 0


def test_top_matches_equal_brute_force():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (700, 6)).astype(float)
    vectors[100:160] = vectors[0]  # ties
    rows, ids = np.arange(700), np.arange(700) // 2 * 3
    for k in (1, 10, 800):
        query, found, score = topk.best_in_chunk(vectors[:20], rows[:20], vectors, rows, ids, k, size=32)
        for q in range(20):
            exact = (vectors @ vectors[q]).astype(int)
            best = [i for i in np.lexsort((rows, ids, -exact)) if i != q][:k]
            assert list(found[query == q]) == best and list(score[query == q]) == list(exact[best])


def test_top_matches_of_odd_tables(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [3.0]), (2, [])], "vec_id long, vector array<double>")
    got = topk.top_matches(vectors, vectors["vec_id"] == 0, k=2).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 0, 5), (0, 1, 0, 5), (0, 2, 1, 3), (0, 2, 1, 3)]
    assert topk.top_matches(vectors.limit(0), vectors["vec_id"] == 0).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 7), None, ["a", "b", "c", None][min(3, i % 11)]) for i in range(400)] + [(1, "w", None, "a")] * 3
    mixed = mixing.mix_sources(docs_of(spark, rows)).collect()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    targets, weights, left = {}, {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(sizes.values())
    while True:
        level = left / sum(w for s, w in weights.items() if s not in targets)
        full = [s for s, w in weights.items() if s not in targets and w * level > 2 * sizes[s]]
        if not full:
            break
        targets |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
    targets = {s: targets.get(s, w * level) for s, w in weights.items()}
    assert len(mixed) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in mixed)
    for source, target in targets.items():
        own = [r for r in mixed if r.source == source]
        assert own[0].target == pytest.approx(target) and sum(r.taken for r in own) == round(target)
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix_sources(docs_of(spark, rows).repartition(3)).collect()))
    repeated = mixing.repeat_documents(docs_of(spark, rows)).groupBy("source").agg({"text": "count"}).collect()
    assert {r.source for r in repeated} == set(weights)


@pytest.mark.parametrize("sizes", [[300, 100], [301, 100], [300, 100, 200], [300, 100, 200, 300, 100], [5, 5, 5, 5], [0, 0, 9], [0, 0], [7], [90, 1, 60, 900]])
def test_targets_of_tied_sources(spark, sizes):
    """Raise one common level per weight until the mix is full; a source stops at twice its size."""
    weights, open_, left = [(3, 1, 2)[i % 3] for i in range(len(sizes))], set(range(len(sizes))), 1.5 * sum(sizes)
    expected = [0.0] * len(sizes)
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * level >= 2 * sizes[i]}
        for i in full or open_:
            expected[i] = 2.0 * sizes[i] if full else weights[i] * level
            left -= expected[i]
        open_ -= full or open_
    table = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx({f"s{i}": t for i, t in enumerate(expected)})


def test_mix_keeps_columns_named_like_its_own(spark):
    docs = docs_of(spark, [(i, "a b c", "en", "s") for i in range(5)]).selectExpr(
        "*", "1 as epochs", "2 as cut_key", "3 as copy", "4 as key", "5 as document", "6 as cut_source")
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r)[-6:] for r in mixed.collect()} == {(1, 2, 3, 4, 5, 6)}


def test_statistics_equal_brute_force(spark):
    texts = ODD_TEXTS + ["a b c a b c", "a a a a", "l\nl\n l\n\n\nl", "#x $y\n#x $y", "p q r s p q r t q r s"]
    docs = docs_of(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.quality_verdicts(docs).collect()}
    for i, t in enumerate(texts):
        w, lines = words(t), [x for x in (t or "").split("\n") if words(x)]
        count = Counter(zip(w, w[1:], w[2:]))
        covered = {k for j in range(len(w) - 2) if count[w[j], w[j + 1], w[j + 2]] > 1 for k in (j, j + 1, j + 2)}
        assert got[i] == (len(w), sum(map(len, w)), sum(c in quality.SYMBOLS for c in t or ""), len(lines) - len(set(lines)), len(covered)), repr(t)


def test_outliers_go_and_ordinary_texts_stay(spark):
    rng = np.random.default_rng(1)
    plain = [" ".join("".join(rng.choice(list("abcdefgh"), int(rng.integers(2, 8)))) for _ in range(120)) for _ in range(120)]
    junk = [" ".join(w + "###" for w in t.split()) for t in plain[:12]]
    docs = docs_of(spark, [(i, t, "en", "s") for i, t in enumerate(plain + junk)])
    kept = {r.doc_id for r in quality.quality_verdicts(docs).where("kept").collect()}
    assert kept == set(range(120))
    assert quality.quality_verdicts(docs.limit(0)).count() == 0


def test_small_sources_are_judged_by_their_own_style(spark):
    rng = np.random.default_rng(2)
    text = lambda end: " ".join("".join(rng.choice(list("abcdefgh"), int(rng.integers(2, 8)))) + end for _ in range(120))
    rows = [(i, text(""), "en", "prose") for i in range(150)] + [(i, text("|"), "en", "tables") for i in range(150, 190)]
    rows += [(i, text("####"), "en", "prose") for i in range(190, 195)] + [(195, text("####"), "en", "one")]
    kept = {r.doc_id for r in quality.quality_verdicts(docs_of(spark, rows)).where("kept").collect()}
    assert kept == set(range(190))


def test_licence_statements(spark):
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore."), (2, "nothing here"), (3, None), (4, ""),
            (5, "a\n\n" + licences.NOTICES["MIT"][0].replace(" to ", "\nto ") + "\n\nb"), (6, "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0!")]
    got = licences.licence_statements(docs_of(spark, [(*r, None, None) for r in rows])).collect()
    assert {(r.doc_id, r.licence, round(r.similarity, 6)) for r in got} == {(1, "MIT", 1.0), (5, "MIT", 1.0), (6, "CC-BY-NC-4.0", 1.0)}


def test_usual_wordings_and_versions_of_licences(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
           "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    stated = [("Licensed under the MIT License.", "MIT"), ("This project is licensed under the MIT License.", "MIT"),
              ("Licensed under the ISC License.", "ISC"), (gnu.format("", 2), "GPL-2.0"), (gnu.format("", 3), "GPL-3.0"),
              (gnu.format("Lesser ", 3), "LGPL-3.0"), (gnu.format("Affero ", 3), "AGPL-3.0"),
              ("Distributed under the GNU General Public License, version 2.", "GPL-2.0")]
    got = licences.licence_statements(docs_of(spark, [(i, t, None, None) for i, (t, _) in enumerate(stated)])).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(i, licence) for i, (_, licence) in enumerate(stated)]


def test_robust_estimates_reach_the_smallest_determinant(spark):
    """Against a plain search from many random starts, with a third of the rows far out and ties among them."""
    rng = np.random.default_rng(11)
    groups = {"a": np.r_[rng.normal(0, 1, (140, 2)) @ [[1, 0.8], [0, 0.5]], rng.normal(6, 0.2, (50, 2))],
              "b": np.r_[rng.normal(3, 2, (90, 2)), np.full((25, 2), 40.0)], "one": np.array([[1.0, 2.0]]), "same": np.ones((30, 2))}
    vectors = spark.createDataFrame([(g, float(x), float(y)) for g, rows in groups.items() for x, y in rows], "g string, x double, y double")
    floors = (0.1, 0.1)
    got = {r.g: r for r in quality.robust_estimates(vectors, "g", ("x", "y"), floors).collect()}
    assert set(got) == set(groups)

    def settle(rows, core):
        for _ in range(50):
            centre, scatter = core.mean(axis=0), np.cov(core.T, bias=True) + np.diag(np.square(floors))
            away = np.einsum("ij,jk,ik->i", rows - centre, np.linalg.inv(scatter), rows - centre)
            core = rows[away <= np.sort(away)[int(np.ceil(quality.CORE_SHARE * len(rows))) - 1]]
        return np.linalg.det(np.cov(core.T, bias=True) + np.diag(np.square(floors))), list(core.mean(axis=0))

    for g, rows in groups.items():
        determinant, centre = min(settle(rows, rows[rng.integers(0, len(rows), 3)]) for _ in range(200))
        assert got[g].volume ** 2 == pytest.approx(determinant, rel=0.02), g
        assert got[g].centre == pytest.approx(centre, abs=0.1), g


def test_cutoff_is_a_chi_square_quantile():
    draws = np.random.default_rng(3).chisquare(4, 400_000)
    assert (draws > quality.chi2_cutoff(0.01)).mean() == pytest.approx(0.01, rel=0.1)
    assert quality.chi2_cutoff(0.05) == pytest.approx(9.488, abs=1e-3)  # from printed tables
    assert quality.chi2_cutoff(0.001) == pytest.approx(18.467, abs=1e-3)


def test_licence_statements_inside_longer_lines(spark):
    filler = "and then some words about other things follow here " * 20
    rows = [(1, "Copyright 2024 Foo. Released under the MIT License."), (2, filler + "licensed under CC BY-SA 4.0 " + filler),
            (3, filler + licences.NOTICES["AGPL-3.0"][0] + filler + "Released under the ISC License. " + filler), (4, filler)]
    got = licences.licence_statements(docs_of(spark, [(*r, None, None) for r in rows])).collect()
    assert sorted(map(tuple, got)) == [(1, "MIT", 1.0, 1), (2, "CC-BY-SA-4.0", 1.0, 1), (3, "AGPL-3.0", 1.0, 1), (3, "ISC", 1.0, 1)]


def test_nearest_examples_are_exact_and_score_held_out_texts(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    examples = toxicity.learn_examples(docs, labels.where(~toxicity.held_out()))
    judged = labels.where(toxicity.held_out()).join(docs, "doc_id").select("text", "toxic").collect()
    for r in judged[:60]:
        places, values = examples.vector(examples.count(toxicity.plain(r.text)))
        scores = values @ examples.impact[places]
        found, similar = examples.nearest(places, values)
        assert np.allclose(similar, np.sort(scores)[::-1][:len(similar)], atol=1e-6)
    scores = np.array([examples.score(r.text)["score"] for r in judged])
    labels = np.array([r.toxic for r in judged])
    assert np.mean((scores - labels) ** 2) < 0.02 and abs(scores.mean() - labels.mean()) < 0.02  # calibrated
    assert scores[scores < 0.2].mean() == pytest.approx(labels[scores < 0.2].mean(), abs=0.02)
    assert scores[scores > 0.8].mean() == pytest.approx(labels[scores > 0.8].mean(), abs=0.05)
    predicted = scores >= toxicity.TOXIC
    clean = [p for p, r in zip(predicted, judged) if not r.toxic]
    toxic = [p for p, r in zip(predicted, judged) if r.toxic]
    assert np.mean(clean) < 0.01 and np.mean(toxic) > 0.8


def test_example_index_takes_little_memory():
    texts = [" ".join(f"w{(i * 37 + j * j) % 5000}" for j in range(300)) for i in range(400)]
    examples = toxicity.Examples([(i, text, i % 2) for i, text in enumerate(texts)], (1.0, 1.0))
    entries = sum(len(set(text.split())) for text in texts)
    del examples.index
    tracemalloc.start()
    try:
        assert examples.index
        assert tracemalloc.get_traced_memory()[1] < 60 * entries
    finally:
        tracemalloc.stop()


def test_copies_of_toxic_examples_are_found_by_rare_words():
    # Made-up words stand for ordinary and abusive ones.
    rng = np.random.default_rng(4)
    clean = [(i, " ".join(f"w{n}" for n in rng.integers(0, 300, 40)), 0) for i in range(200)]
    toxic = [(200 + i, " ".join(f"rare{i}x{n}" for n in range(20)), 1) for i in range(5)]
    examples = toxicity.Examples(clean + toxic, (1.0, 1.0))
    for i, text, label in clean[:5] + toxic:
        found = examples.score(text)
        assert (found["score"] >= toxicity.TOXIC) == bool(label)
        assert found["evidence"][0]["doc_id"] == i and found["evidence"][0]["similarity"] == pytest.approx(1)


def test_no_example_votes_on_itself():
    # Made-up words; the two toxic texts share one of them with each other.
    clean = [(i, f"calm words number{i} here", 0) for i in range(20)]
    toxic = [(90, "nasty first text", 1), (91, "nasty second piece", 1)]
    examples = toxicity.Examples(clean + toxic, (1.0, 1.0))
    relabelled = toxicity.Examples([*clean[1:], (0, clean[0][1], 1), *toxic], (1.0, 1.0))
    places, values = examples.vector(examples.count(toxicity.plain(toxic[0][1])))
    assert {e["doc_id"] for e in examples.votes(places, values, own=90)[1]} == {91}
    assert {e["doc_id"] for e in examples.votes(places, values)[1]} == {90, 91}
    for e in (examples, relabelled):
        places, values = e.vector(e.count(toxicity.plain(clean[0][1])))
        share, evidence = e.votes(places, values, own=0)
        assert share == 0 and 0 not in {x["doc_id"] for x in evidence}


def test_curve_follows_the_labels_and_never_falls():
    rng = np.random.default_rng(7)
    shares = rng.uniform(size=4000)
    odds = np.log((shares + 1e-3) / (1 - shares + 1e-3))
    toxic = (rng.uniform(size=4000) < 1 / (1 + np.exp(-2 * odds - 1))).astype(float)
    assert toxicity.fit_curve(shares, toxic, np.ones(4000)) == pytest.approx((2, 1), abs=0.2)
    assert toxicity.fit_curve(shares, 1 - toxic, np.ones(4000))[0] == 0
    slope, offset = toxicity.fit_curve(np.array([0.0]), np.array([0.0]), np.ones(1))
    assert slope > 0.9 and abs(offset) < 0.1


def test_learned_examples_are_sent_without_their_index(spark):
    # Made-up words stand for ordinary and abusive texts.
    docs = spark.createDataFrame([(i, f"{'nasty' if i % 2 else 'calm'} words number{i}") for i in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    examples = toxicity.learn_examples(docs, labels)
    assert "index" not in vars(examples)  # the calling process holds the word counts only
    scores = [examples.score(r.text, r.doc_id) for r in docs.collect()]
    assert "index" in vars(examples)
    sent = pickle.loads(pickle.dumps(examples))
    assert "index" not in vars(sent) and [sent.score(r.text, r.doc_id) for r in docs.collect()] == scores
    here = toxicity.Examples([(r.doc_id, r.text, r.doc_id % 2) for r in docs.collect()], (1.0, 1.0))
    assert [here.score(r.text, r.doc_id) for r in docs.collect()] == scores


def test_scoring_frees_the_tokenizer_that_an_earlier_task_left(spark, tokenizers):
    left = weakref.ref(bpe_codec._codec(f"{tokenizers}/byte_bpe_50k.json", True))
    assert left() is bpe_codec._codec(f"{tokenizers}/byte_bpe_50k.json", True)  # kept for the next task of its kind
    score = toxicity.scorer(spark, toxicity.Examples([(1, "calm words", 0)], (1.0, 1.0))).func
    assert score(pa.array(["calm"]), pa.array([None], pa.int64()))[0]["evidence"][0]["doc_id"].as_py() == 1
    assert left() is None


def test_scoring_without_labels_gives_zero(spark):
    docs = odd_docs(spark)
    none = toxicity.learn_examples(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    scored = docs.select(toxicity.scorer(spark, none)(docs["text"], docs["doc_id"])["score"].alias("s")).collect()
    assert {r.s for r in scored} == {0.0} and len(scored) == len(ODD_TEXTS) + 3


def test_pipeline_stages_follow_on(spark, data_dir):
    import corpus_pipeline
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.keep(stage(spark, docs, root), "test-stage")
        counts.append(after.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.columns == docs.columns
            docs = after
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0 and counts[4] == counts[5] > 0
    texts = Counter(r.text for r in docs.select("text").collect())
    assert texts == Counter(r.text for r in after.select("text").collect())
