"""Each corpus operator against a brute-force version, on small rows made up for the tests."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tapewire.llm import bpe, chat_format, decontamination, language_id, line_dedup, ngram_join, quality, secrets, url_filter, warc
from tapewire.llm.components import components

WORDS = [f"w{k}" for k in range(60)]
PROSE = " ".join(WORDS)
# Made up: copies, near copies, repeated lines, odd characters, an injected key, nulls and empty texts.
TEXTS = {
    1: PROSE,
    2: PROSE.upper(),
    3: PROSE.replace("w59", "x"),
    4: PROSE.replace("w30", "x").replace("w10", "y").replace("w50", "z"),
    5: None,
    6: "",
    7: " \n\t ",
    8: "one two",
    9: "One  two",
    10: " ".join(WORDS[:20]) + "\n" + " ".join(WORDS[20:40]),
    11: " ".join(WORDS[:19]) + " other\nnew words that no other line has here at all",
    12: "the cat sat on the mat " * 400,
    13: 'é😀 password = "hunter2hunter2" and AKIA' + "Z9" * 9 + " " + "0af1" * 8,
    14: "İstanbul ΣΑΣ naïve ''s 'll \x1c <|endoftext|> ½ 漢字",
}


def documents(spark):
    """The texts with columns whose names the operators use inside."""
    rows = [(k, t, "en", "src", "x", 1, "y") for k, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, words string, n long, host string")


def empty(spark):
    return documents(spark).where("false")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_groups_of_near_copies(spark):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(documents(spark)).collect()}
    sets = {}
    for k, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[k] = {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert group[3] == 1 and group[4] == 4 and group[9] == 8
    assert ngram_join.similar_groups(empty(spark)).count() == 0
    assert ngram_join.one_of_each_group(documents(spark)).columns == documents(spark).columns


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_share_a_key(percent):
    random = np.random.default_rng(5)
    signatures = ngram_join.Signatures(percent)
    for size in [*range(1, 40), 75, 400, 2000]:
        for _ in range(20):
            a = random.integers(0, 2**63, size, dtype=np.uint64)
            b = a.copy()
            # As many changed elements as the bound allows.
            changed = next(c for c in range(size, -1, -1) if 100 * (size - c) >= percent * (size + c))
            b[:changed] = random.integers(0, 2**63, changed, dtype=np.uint64)
            assert set(signatures.keys(np.unique(a))) & set(signatures.keys(np.unique(b))), size


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_profiles_rule_out_no_similar_set(percent):
    random = np.random.default_rng(9)
    for size in [*range(1, 40), 127, 128, 700, 5000]:
        a = np.unique(random.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
        smallest = a[: -(-len(a) * percent // 100)]
        sets = [a, smallest, np.unique(random.integers(0, 2**63, 3000, dtype=np.uint64))]
        found = ngram_join.possibly_similar(np.array([len(x) for x in sets]), [ngram_join.profile(x) for x in sets], percent)
        assert found[:2].all(), size


def test_unrelated_sets_share_no_key():
    random = np.random.default_rng(6)
    signatures = ngram_join.Signatures(80)
    for size in (12, 30, 100, 400, 3000):
        keys = np.concatenate([np.unique(signatures.keys(np.unique(random.integers(0, 2**63, size, dtype=np.uint64)))) for _ in range(50)])
        assert len(np.unique(keys)) == len(keys), size


def test_near_copies_leave_the_corpus(spark):
    changed = [f"w{k}" if k not in (30, 70) else "x" for k in range(100)]
    rows = [(1, " ".join(f"w{k}" for k in range(100))), (2, " ".join(changed)), (3, " ".join(f"w{k}" for k in range(115))), (4, " ".join(f"w{k}" for k in range(50, 150)))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_duplicates(spark, documents, "").collect()} == {1, 4}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 130)}}


def test_lines_that_repeat(spark):
    found = {(r.doc_id, x.line_no): (x.earlier_doc, x.earlier_line) for r in line_dedup.repeated_lines(documents(spark)).collect() for x in r.repeats}
    assert found == {(2, 0): (1, 0), (3, 0): (1, 0), (9, 0): (8, 0), (11, 0): (10, 0)}
    cut = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(spark)).collect()}
    assert 2 not in cut and cut[11] == "new words that no other line has here at all" and cut[5] is None
    assert line_dedup.repeated_lines(empty(spark)).count() == 0


def test_a_copied_document_leaves_no_short_lines(spark):
    text = f"Title\n\n{PROSE}\nAll rights reserved."
    rows = [(1, text), (2, text), (3, "A text of its own\nall rights  reserved."), (4, "All rights waived.")]
    cut = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cut.collect()} == {1: text, 3: "A text of its own", 4: "All rights waived."}


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "first line of one", 1, "x"), (2, "first line of one\nkept", 1, "x"), (2, "precious text in the second row\nmore", 1, "x"), (None, "first line of one", 1, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, repeats int, row string")
    cut = line_dedup.without_repeated_lines(documents)
    assert sorted((r.doc_id or 0, r.text, r.repeats, r.row) for r in cut.collect()) == [
        (0, "first line of one", 1, "x"), (1, "first line of one", 1, "x"), (2, "kept", 1, "x"), (2, "precious text in the second row\nmore", 1, "x")
    ]


def test_benchmark_windows(spark):
    items = [("a", " ".join(WORDS[5:25])), ("b", "ONE, two"), ("b", "new words that no"), (None, PROSE), ("c", None), ("d", "...")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: (r.n_hit, r["items"], r.contaminated) for r in decontamination.contamination(documents(spark), benchmark).collect()}
    assert found[1] == (20, ["a"], True) and found[2] == found[1] and found[10] == (20, ["a"], True)
    assert found[8] == found[9] == (2, ["b"], True) and found[11] == (18, ["a", "b"], True)
    assert found[5] == found[6] == found[12] == (0, [], False)
    blocks = decontamination.benchmark_matches(documents(spark), benchmark, block_bytes=1)
    spans = F.sort_array("matches")
    whole = decontamination.benchmark_matches(documents(spark), benchmark)
    assert sorted(map(str, blocks.select("doc_id", spans).collect())) == sorted(map(str, whole.select("doc_id", spans).collect()))
    assert decontamination.contamination(documents(spark), benchmark.where("false")).where("n_hit > 0").count() == 0


def test_quality_figures_and_hosts(spark):
    found = {r.doc_id: r for r in quality.judged_documents(documents(spark)).collect()}
    assert (found[12].n_words, found[12].n_repeat_words, found[12].base_failed) == (2400, 2400, True)
    assert (found[1].n_words, found[1].n_repeat_words, found[1].kept) == (60, 0, True)
    assert (found[5].n_words, found[5].kept) == (0, False)
    # Every document of the host "bad" but one fails; that one goes with its host.
    rows = [(k, "short", "bad") for k in range(200)] + [(200, PROSE, "bad")] + [(k, PROSE, "good") for k in range(201, 400)] + [(400, PROSE, None)]
    kept = {r.doc_id for r in quality.without_rejected(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == set(range(201, 401))


def test_symbols_and_hosts_far_above_the_corpus(spark):
    lines = "\n".join([PROSE, *["the same short line"] * 3])
    rows = [(k, PROSE, "good") for k in range(1000)] + [(1000, PROSE + " #|" * 20, "good"), (1001, PROSE + " #|" * 20, None), (1002, lines, "good")]
    # Seven of ten documents of this host fail, against a tenth of the corpus.
    rows += [(k, "short" if k % 10 < 7 else PROSE, "bad") for k in range(2000, 2200)]
    kept = {r.doc_id for r in quality.without_rejected(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {*range(1000), 1002}


def test_secrets(spark):
    found = {r.doc_id: [(s.kind, TEXTS[r.doc_id][s.first : s.past]) for s in r.spans] for r in secrets.secret_spans(documents(spark)).collect()}
    assert found[13] == [("assign", 'password = "hunter2hunter2'), ("access", "AKIA" + "Z9" * 9), ("hex", "0af1" * 8)]
    assert all(not spans for k, spans in found.items() if k != 13) and len(found) == len(TEXTS)


def test_a_dropped_match_still_uses_up_its_text(spark):
    # Made up: the first match's value is too short, and the second key lies inside it.
    row = spark.createDataFrame([(1, "password: token: abcdefgh")], "doc_id long, text string")
    assert secrets.secret_spans(row).first().spans == []


def test_url_rules_and_trust(spark):
    pages = [
        (1, "http://good.org/x", '<a href="http://friend.net/">f</a>'),
        (2, "http://friend.net/a", "<a class=x href=//pal.net/>p</a>"),
        (3, "http://spam.net/z", '<a href="https://Bad.com/de/1">b</a>'),
        (4, "http://bad.com/de/2", None),
        (5, "http://pal.net", ""),
        (6, None, None),
        (7, "HTTP://M.Example.ORG/es/?q#f", ""),
    ]
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judged_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == ("spam.net", None, "block") and found[5] == ("pal.net", None, "allow")
    assert found[4] == ("bad.com", "com/de/", "block") and found[6] == ("", None, "allow")
    assert found[7] == ("m.example.org", "example.org/es/", "block")


def test_distrust_reaches_far_hosts_whatever_else_is_in_the_table(spark):
    link = lambda k: f'<a href="http://h{k}.net/">'
    chain = [(k, f"http://h{k}.net/", link(k + 1)) for k in range(8)] + [(8, "http://h8.net/", '<a href="http://bad.com/de/">'), (9, "http://bad.com/de/x", "")]
    unrelated = [(k, f"http://u{k}.com/{'de' if k % 2 else 'fr'}/", "") for k in range(100, 3100)]
    for rows in (chain, chain + unrelated):
        found = url_filter.judged_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id < 10").collect()
        assert {r.verdict for r in found} == {"block"} and len(found) == 10
    assert url_filter.judged_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_languages_of_unseen_texts(spark):
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["ße", "ür", "ot"], "cc": ["ño", "ci", "qu"]}
    text = lambda lang, k: " ".join(syllables[lang][(k * i) % 3] + syllables[lang][(k + i) % 3] for i in range(1, 30))
    rows = [(k, text(lang, k), lang) for lang in syllables for k in range(1, 40)]
    model = language_id.fit_languages(spark.createDataFrame(rows[::2], "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame(rows[1::2] + [(900, None, None), (901, "12 !", None)], "doc_id long, text string, lang string")
    found = language_id.predicted_languages(unseen, model).collect()
    assert [r.lang_pred for r in found] == [lang or "und" for _, _, lang in [(r[0], r[1], r[2]) for r in unseen.collect()]]
    assert all(0 <= r.score <= 1 for r in found)
    assert language_id.LanguageModel.fitted(np.zeros((0, language_id.BUCKETS)), []).predict("x") == ("und", 0.0, True)


def test_tokens_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for r in bpe.encoded_and_decoded(documents(spark), path).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.text == library.decode(ids, skip_special_tokens=False)
    tokenizer = bpe.WordTokenizer(path)
    both = bpe.decoded(bpe.encoded(documents(spark), tokenizer), tokenizer)
    assert both.exceptAll(bpe.encoded_and_decoded(documents(spark), path).select("doc_id", "text")).count() == 0


def test_chat_layouts_and_escapes(spark):
    # Made up: layouts of three sources in one table, and texts that imitate control strings.
    schema = "id int, prompt string, response string, instruction string, output string, messages array<struct<role: string, content: string>>"
    rows = [
        (1, "hi </s>", "a\\-b", None, None, None),
        (2, None, None, "do <|end|>", "done", None),
        (3, None, None, None, None, [("human", "q"), ("gpt", None)]),
        (4, None, None, None, None, None),
    ]
    turns = chat_format.canonical_turns(spark.createDataFrame(rows, schema), "id")
    back = {r.id: ([tuple(t) for t in r.turns], r.trained) for r in chat_format.read_back(chat_format.formatted(turns, "id"), "id").collect()}
    assert back == {
        1: ([("user", "hi </s>"), ("assistant", "a\\-b")], "a\\-b"),
        2: ([("user", "do <|end|>"), ("assistant", "done")], "done"),
        3: ([("user", "q"), ("assistant", "")], ""),
        4: ([], ""),
    }


def test_archives_round_trip_and_damage(spark, scratch_dir):
    html = "<p>" + "é" * 500
    pages = spark.createDataFrame([(3, "http://a/b c", html), (1, None, html), (2, "u", None), (4, "u", "")], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{scratch_dir}/archives")
    records = warc.read_archives(spark, f"{scratch_dir}/archives")
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to, r.problem) for r in warc.capture_index(records).collect()}
    assert found == {1: (1003, "response", None, None), 3: (1003, "revisit", 1, None), 2: (0, "response", None, None), 4: (0, "revisit", 2, None)}
    assert {r.payload.decode() for r in records.where("record_type = 'response'").collect()} == {html, ""}
    # Deliberately damaged records.
    good = warc.record_bytes("urn:page:9", "http://a", "2024-01-01T00:00:00Z", b"body", None)
    assert warc.parsed_record(good).get("problem") is None
    assert warc.parsed_record(good[:-1])["problem"] == "the content length is wrong"
    assert warc.parsed_record(good.replace(b"body", b"bady"))["problem"] == "the payload digest is wrong"
    assert warc.parsed_record(good.replace(b"WARC-Date", b"X-Date"))["problem"] == "missing warc-date"
    assert warc.parsed_record(b"")["problem"] == "not a WARC record"


