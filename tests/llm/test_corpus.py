"""Corpus operators against brute-force versions and exact round trips, on small made-up texts."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from macrolens.llm import (benchmarks, html, packing, passages, personal, quality, records, reputation, simhash, substrings, tokens, wordstats)
from macrolens.llm.graph import components
from macrolens.session import materialize, new_run_dir

ODD = [None, "", " ", "\n", "  two  spaces ", "a\n b \t c", "it's 'd 12 345", "ΑΣ Σ ß İ", "x" * 5000, "日本 語　x", "a <|endoftext|> b", "\x1c a b\x1c c"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence(seed, n):
    return " ".join(f"w{v}" for v in np.random.default_rng(seed).integers(0, 5000, n))


def corpus(spark):
    """Copies, shared passages, a long text and odd ones; extra columns clash with inner names."""
    shared = sentence(99, 60)
    texts = [*ODD, *(f"{sentence(k, 40)} {shared} {sentence(k + 50, 30)}" for k in range(4)), *[sentence(7, 120)] * 5,
             f"{sentence(8, 100)} {sentence(8, 100)}", sentence(9, 9000)]
    rows = [(k, t, "en" if k % 2 else None, "s", k, 0) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, block int").repartition(3), texts


@pytest.mark.parametrize("name, byte_level", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_ids_by_word_equal_those_of_whole_texts(name, byte_level):
    texts = [*ODD, "Plain words, with signs... and <tags>", sentence(1, 50)] * 2
    counts, ids = tokens.WordEncoder(vocabulary(name), byte_level).encode(pa.array(texts, pa.string()))
    want = [Tokenizer.from_file(vocabulary(name)).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(x) for x in want]
    assert ids.tolist() == sum(want, [])


def test_checksum_of_the_standard_example():
    plain = 0xE3069283
    data = np.frombuffer(b"123456789" + b"123456789", np.uint8)
    assert records.masked_crc32c(data, np.array([9, 0, 9])).tolist()[::2] == [((plain >> 15 | plain << 17) + 0xA282EAD8) & 0xFFFFFFFF] * 2


def test_records_read_back_as_written(spark):
    df, texts = corpus(spark)
    folder = new_run_dir(spark, "test-records")
    manifest = records.write_records(df, folder, vocabulary("byte_bpe_50k.json"))
    got = sorted(records.record_summary(manifest, folder).collect())
    tokenizer, start = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), 0
    for row, text in zip(got, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    name = manifest.first().file
    plain = {int(e["doc_id"]): None for run, _ in records.read_file(folder, name) for e in run}
    assert {d for d, _ in records.shuffled_records(folder, name)} == set(plain)
    assert records.write_records(df.limit(0), new_run_dir(spark, "test-records"), vocabulary("byte_bpe_50k.json")).count() == 0


def test_damaged_record_is_noticed(spark, tmp_path):
    manifest = records.write_records(corpus(spark)[0].coalesce(1), f"file://{tmp_path}", vocabulary("byte_bpe_50k.json"))
    path = tmp_path / f"{manifest.first().file}.records"
    raw = bytearray(path.read_bytes())
    raw[len(raw) // 2] ^= 1
    path.write_bytes(raw)
    with pytest.raises(ValueError):
        list(records.read_file(f"file://{tmp_path}", manifest.first().file))


def test_first_fit_decreasing_matches_a_plain_search():
    for seed in range(30):
        lengths = np.random.default_rng(seed).integers(1, 20, 40)
        bins, room = [], []
        for item in np.argsort(-lengths, kind="stable").tolist():
            k = next((k for k, r in enumerate(room) if r >= lengths[item]), len(room))
            if k == len(room):
                room.append(20)
                bins.append([])
            room[k] -= lengths[item]
            bins[k].append(item)
        assert packing.first_fit_decreasing(lengths, 20) == bins


def test_packing_keeps_every_id_once_without_padding(spark):
    df, texts = corpus(spark)
    rows = packing.pack_documents(df, vocabulary("word_bpe_49k.json"), size=256, group_docs=8).toPandas()
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for doc, part in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(part.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 1]
        assert part.start.tolist() == [0, *part.length.cumsum().tolist()[:-1]]
    assert rows.doc_id.nunique() == len(texts)
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum().tolist()[:-1]]
        assert part.length.sum() <= 256 and part.length.sum().bit_count() == 1


def test_word_counts_by_hand():
    assert wordstats.text_counts(None) == wordstats.text_counts("") == (0, 0, 0, 0, 0)
    assert wordstats.text_counts("a b c\na b c\n\n\nx# é") == (8, 9, 1, 1, 6)
    assert wordstats.text_counts("a a a a") == (4, 4, 0, 0, 4)


def test_unusual_documents_are_rejected(spark):
    """Ordinary texts stay; made-up junk, full of signs, goes."""
    texts = [sentence(k, 80) for k in range(300)] + [" ".join(f"{w}$$#" for w in sentence(k, 80).split()) for k in range(30)] + [None, "short"]
    df = spark.createDataFrame([(k, t, "en", None) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality.judge_documents(df).collect()}
    assert all(got[k].kept for k in range(300)) and not any(got[k].kept for k in range(300, 332))
    assert got[330].base_failed and not got[310].base_failed
    assert quality.judge_documents(df.limit(0)).count() == 0


def test_small_groups_are_judged_by_their_own_documents(spark):
    """A few texts in a language of longer words stay; made-up junk, full of signs, goes from small groups too."""
    junk = lambda text: " ".join(f"{w}$$#" for w in text.split())
    longer = lambda text: text.replace("w", "wordsof")
    texts = [(sentence(k, 80), "en") for k in range(60)] + [(longer(sentence(k, 80)), "fi") for k in range(12)]
    texts += [(junk(sentence(90, 80)), "en"), (junk(longer(sentence(91, 80))), "fi")]
    df = spark.createDataFrame([(k, t, lang, None) for k, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in quality.judge_documents(df).where("not kept").collect()) == [72, 73]


def test_fingerprint_and_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for _ in range(1200)], np.uint64)
    prints = np.unique(centres[rng.integers(0, 40, 1200)] ^ flips)
    roots = np.arange(len(prints))
    for k in range(len(prints)):
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[k]) <= 4)
        roots[np.isin(roots, roots[near])] = roots[near].min()
    nodes = spark.createDataFrame([(k, int(v)) for k, v in enumerate(prints.view(np.int64))], "node long, fingerprint long")
    for part_size in (100_000, 40):  # the small size cuts parts into blocks
        found = {r.node: r.root for r in components(simhash.links(nodes, part_size=part_size)).collect()}
        assert [found.get(k, k) for k in range(len(prints))] == roots.tolist()


def test_texts_without_words_share_fingerprint_zero(spark):
    got = {r.doc_id: r for r in simhash.near_duplicates(corpus(spark)[0]).collect()}
    assert {got[k].fingerprint for k in range(4)} == {"0" * 16} and {got[k].component_id for k in range(4)} == {0}
    assert {got[k].component_id for k in range(16, 21)} == {16}


def test_test_items_are_found_in_long_documents(spark):
    item, other = sentence(500, 20), sentence(501, 30)
    texts = [f"{sentence(k, 3000)} {item.upper()} {sentence(k + 1, 3000)}" for k in range(2)] + [" ".join(item.split()[:12]), None, "", sentence(5, 900)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "too short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.containment) for r in benchmarks.benchmark_hits(df, tests).orderBy("doc_id").collect()] == [(0, 1, 1.0), (1, 1, 1.0)]


def test_personal_data_is_found_and_masked():
    # Invented addresses and numbers.
    text = "Mail ann.b+c@mail.example.com, 10.0.0.300 or 10.1.2.3; card 4111 1111 1111 1111, call +1 (499) 555-6503. IBAN: DE89 3704 0044 0532 0130 00 ok"
    found = [(kind, text[a:b]) for kind, a, b in personal.find_spans(text)]
    assert found == [("email", "ann.b+c@mail.example.com"), ("ip", "10.1.2.3"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (499) 555-6503"), ("account", "DE89 3704 0044 0532 0130 00")]
    assert personal.masked("see a@b.co now") == "see <EMAIL> now"
    assert personal.masked(None) is None and personal.find_spans("") == [] and personal.find_spans("the account of a secret token") == []


@pytest.mark.parametrize("size", [16, 64, 65, 128, 5000])
def test_long_credentials_are_found_whole(size):
    # Invented credentials.
    key = ("0f3a9c71" * size)[:size]
    assert personal.masked(f'token = "{key}", then text') == 'token = "<ACCOUNT>", then text'
    assert personal.masked(f"see https://{key}:{key}@host.example/x now") == "see <URL> now"


@pytest.mark.parametrize("text, want", [
    # Invented numbers and credentials.
    ("account 1234 5678 9012 3401 was closed", "account <ACCOUNT> was closed"), ("SSN: 123 45 6789.", "SSN: <ACCOUNT>."),
    ("passport no 12 34 56789", "passport no <ACCOUNT>"), ("password: hunter2longword", "password: <ACCOUNT>"),
    ("api_key: sk_live_ab12cd34ef56, then", "api_key: <ACCOUNT>, then"), ("secret='a1/b+c==' end", "secret='<ACCOUNT>' end"),
    ("password: please change it", None), ("an account of 12 or 15 people", None), ("the token was given in 1999", None), ("secret: " + "token=" * 9, None)])
def test_identifiers_are_masked_to_their_end_and_words_stay(text, want):
    assert personal.masked(text) == (want or text)


def test_many_cues_before_plain_words_are_read_once():
    assert personal.find_spans("token=" * 200_000) == []


def plain_numbers(text):
    """Addresses, cards and phones by their patterns alone."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    cards = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    phones = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
    return {"ip": ips, "card": cards, "phone": phones}


@pytest.mark.parametrize("seed", range(20))
def test_numbers_match_their_patterns(seed):
    text = "".join(np.random.default_rng(seed).choice(list("0123456789012.. -+(x"), 3000))
    got = {kind: [s[1:] for s in personal.find_spans(text) if s[0] == kind] for kind in ("ip", "card", "phone")}
    assert got == plain_numbers(text)


def test_a_vocabulary_too_large_for_its_ids_is_refused():
    with pytest.raises(ValueError, match="do not fit"):
        tokens.encoder(vocabulary("byte_bpe_50k.json"), True, 8)


def test_cues_within_one_identifier_are_read_once():
    # Made-up text: every part is a cue, but only the last one has enough digits behind it.
    text = "token a" + "-tokenb" * 200_000 + "-" * 2 + "token12345678"
    assert [(kind, text[a:b]) for kind, a, b in personal.find_spans(text)] == [("account", "12345678")]


@pytest.mark.parametrize("seed", range(20))
def test_addresses_match_the_pattern(seed):
    text = "".join(np.random.default_rng(seed).choice(list("ab@.-%@. "), 400))
    want = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [(a, b) for kind, a, b in personal.find_spans(text) if kind == "email"] == want


def test_rules_and_reputation_judge_urls(spark):
    urls = ["https://www.Example.com/en/x?q", "http://a.example.com/en/", "http://b.net/fr/1", "nothing", None, *["http://bad.org/1"] * 40, *["http://good.org/1"] * 40]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(k, k < 45) for k in range(5, 85)], "page_id long, bad boolean")
    got = [(r.host, r.path, r.rule, r.verdict) for r in reputation.filter_urls(pages, labels).orderBy("page_id").collect()]
    assert got[:3] == [("www.example.com", "/en/x", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"), ("b.net", "/fr/1", "net/fr/", "block")]
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert {g[3] for g in got[5:45]} == {"block"} and {g[3] for g in got[45:]} == {"allow"}


def test_page_text_without_furniture(spark):
    page = ('<head><title>t</title><script>var a="</p>"</script></head><nav><a href=x>Menu</a></nav><div class="x1"><a href=y>More</a></div>'
            '<div id=c><h1>Head &amp; line</h1><p>One<br>two <b>three<p>Last</p><div class="comments">Nice!</div></div><footer>&copy;</footer>')
    pages = spark.createDataFrame([(k, "http://h.example/", page) for k in range(6)] + [(6, None, None), (7, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html.extract_text(pages).collect()}
    assert got[0] == got[5] == "Head & line\n\nOne two three\n\nLast"
    assert got[6] == got[7] == ""


def test_text_on_every_page_of_a_host_is_removed(spark):
    rows = [(k, "http://h.example/", f'<div class="x1">Read our terms.</div><div class="x2"><p>{sentence(k, 9)}</p></div>') for k in range(6)]
    got = html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {k: sentence(k, 9) for k in range(6)}


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><article>Text</article></body>',
    '<body class="sidebar"><p>Text</p></body>',
    '<article class="post comments-open">Text</article>',
    '<article class="related">Text</article>',
    '<div class="search"><div class="menu"><main>Text</main></div></div>',
    '<article>Text<div class="comments"><article class="comment">Nice!</article></div></article>',
    '<main>Text<div class="related">More</div></main>'])
def test_names_do_not_hide_the_main_text(page):
    assert html.main_text(page) == "Text"


def test_what_articles_of_a_host_have_in_common_stays(spark):
    """Made-up pages with equal headings and words between words, beside notices without telling names."""
    text = lambda k: [sentence(k, 30), f"{sentence(k + 50, 2)} and {sentence(k + 90, 2)}", "Background", "Share of trade", sentence(k + 130, 40)]
    page = lambda k: ('<body class="x"><div class="site-header">Site</div><div class="q1"><p>We use <b>small</b> files.</p></div><div class="body {}">'
                      '<p>{}</p><p><b>{}</b> and <i>{}</i></p><h2>{}</h2><h2 class="share">{}</h2><p>{}</p></div>'
                      '<div class="related-posts">More {}</div><div class="site-footer">{}</div></body>').format(
                          "no-sidebar", text(k)[0], *text(k)[1].split(" and "), *text(k)[2:], k, k)
    for n in (2, 6):
        rows = [(k, "http://h.example/", page(k)) for k in range(n)]
        got = html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
        assert {r.page_id: r.text for r in got} == {k: "\n\n".join(text(k)) for k in range(n)}


@pytest.mark.parametrize("page, want", [
    (f'<div class="text"><p>{"word " * 50}</p></div><article><p>Teaser</p></article>', ("word " * 50).strip() + "\n\nTeaser"),
    ('<article><h2 class="share">Share</h2><p>Text of it</p></article><div class="cookie-banner">Accept</div>', "Share\n\nText of it"),
    ("<div>" * 5000 + "deep" + "</div>" * 10, "deep"), ("<span>" * 5000 + "deep", "deep")])
def test_text_goes_by_where_most_of_it_is(page, want):
    assert html.main_text(page) == want


def test_a_fixed_text_is_one_that_fills_its_element_on_all_pages(spark):
    """Against a plain count over made-up pages."""
    random = np.random.default_rng(3)
    made = lambda: [(f"c{random.integers(4)}", f"t{random.integers(3)}") for _ in range(random.integers(2, 7))] + [("c9", "same")]
    pages = [made() for _ in range(4)]
    rows = [("h", "".join(f'<div class="{c}">{t}</div>' for c, t in p)) for p in pages]
    got = html.host_templates(spark.createDataFrame(rows + rows[:2], "host string, html string")).first()
    want = set()
    for c, t in {x for p in pages for x in p}:
        of_text, of_element = [p.count((c, t)) for p in pages], [sum(x[0] == c for x in p) for p in pages]
        if of_text == of_element and 5 * sum(map(bool, of_text)) >= 4 * len(pages):
            element = html.Element("div", f' class="{c}"', None)
            want.add(html.text_token(element, t))
    assert set(got.fixed_texts) == want and want


def test_repeated_passages_match_a_plain_search(spark):
    df, texts = corpus(spark)
    got, seen = {r.doc_id: r for r in passages.mark_repeats(df).collect()}, set()
    for doc, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - 19):
            if (window := tuple(words[k:k + 20])) in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone).encode()
        assert (got[doc].n_words, got[doc].n_removed, bytes(got[doc].kept)) == (len(words), len(gone), kept)


def test_matching_statistics_match_a_plain_search():
    rng = np.random.default_rng(0)
    for _ in range(60):
        texts = list({bytes(rng.choice(list(b"ab\0"), rng.integers(1, 25)).astype(np.uint8)) for _ in range(4)})
        places = [(i, p) for i, t in enumerate(texts) for p in range(len(t))]
        want = [max(len(os.path.commonprefix([texts[i][p:], texts[j][q:]])) for j, q in places if (i, p) != (j, q)) if len(places) > 1 else 0
                for i, p in places]
        assert substrings.matching_statistics(texts, 3).tolist() == want


def test_a_common_phrase_does_not_gather_different_texts():
    phrase = " this line stands in very many documents of the corpus "
    texts = [f"{sentence(2 * k, 60)}{phrase}{sentence(2 * k + 1, 60)}".encode() for k in range(200)]
    hashes = substrings.Windows(texts, 200).hashes
    assert len(np.unique(hashes)) == len(hashes)
    again = substrings.Windows([texts[0][:350], b"x" + texts[0]], 200)
    assert np.isin(again.hashes[again.low < 151], again.hashes[again.low > 350]).all()


def test_repeated_substrings_match_a_plain_search(spark):
    df, texts = corpus(spark)
    raw, times = [(t or "").encode() for t in texts], {}
    for t in raw:
        for k in range(len(t) - 199):
            times[t[k:k + 200]] = times.get(t[k:k + 200], 0) + 1
    got = {r.doc_id: r for r in substrings.remove_repeats(df).collect()}
    for doc, t in enumerate(raw):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if times[t[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        spans = int(np.sum(np.diff(np.append(0, gone.astype(int))) == 1))
        assert (got[doc].n_removed, got[doc].n_spans, got[doc].kept_sha256) == (gone.sum(), spans, hashlib.sha256(kept).hexdigest())


def test_stages_keep_the_columns_and_take_effect(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns, name
        docs = materialize(after, spark, "test-stage")
    assert 0 < docs.count() < before
    assert docs.where(F.col("text").contains("@mail")).count() == 0


def test_stages_take_an_empty_table(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0


def test_null_and_repeated_ids_neither_hide_nor_merge_documents(spark):
    """Stages judge rows, not ids; extra columns may have any name."""
    good, item = sentence(21, 80), sentence(22, 30)
    rows = [(None, good), (None, good), (None, None), (3, good), (3, "short"), (4, f"{sentence(23, 60)} {item}"), (None, f"{sentence(24, 60)} {item}")]
    docs = spark.createDataFrame([(k, t, None, None, 0, 1) for k, t in rows], "doc_id long, text string, lang string, source string, row_key_0 long, item_id long")
    left = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    assert left(quality.keep_good_documents(docs)) == sorted((r for r in rows if r[1] not in (None, "short")), key=str)
    assert [t for _, t in left(simhash.drop_near_duplicates(docs))].count(good) == 1 and simhash.drop_near_duplicates(docs).count() == 5
    tests = spark.createDataFrame([(1, item), (1, item), (None, item)], "item_id long, text string")
    assert left(benchmarks.drop_benchmark_documents(docs, tests)) == sorted(rows[:5], key=str)
    assert [(r.doc_id, r.item_id, r.containment) for r in benchmarks.benchmark_hits(docs, tests).collect()] == [(4, 1, 1.0)]
    folder = new_run_dir(spark, "test-records")
    read = records.record_summary(records.write_records(docs, folder, vocabulary("byte_bpe_50k.json")), folder).collect()
    assert sorted(str(r.doc_id) for r in read) == sorted(str(k) for k, _ in rows)
