"""The corpus operators against brute force on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from pydoc_data.topics import topics

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemask.llm import fertility, ledger, mixture, near_duplicates, secrets, shards, text, token_counts, topk, toxicity, transducer, url_filter, word_bpe

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD = [None, "", " \n\t", "one", "a b c", "É’s \x85 don't ﬁ 中文 🎉 <|endoftext|> x", "it's\x1fok\xa0now", "x" * 5000, "the same line\nthe same line\n" * 30]


def _prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "lor", "mi", "ten", "ku", "sa"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """A folder with documents: odd texts, prose, repeated rows, a null id and a null source."""
    rows = [(i, t, "en", "a") for i, t in enumerate(ODD)]
    rows += [(100 + i, _prose(i, 20 + 9 * i), None, "bc"[i % 2]) for i in range(40)]
    rows += [rows[-1], rows[-1], (None, "no id " * 4, "xx", None), (300, _prose(3, 47), "en", None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCS).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame([], "vec_id bigint, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _texts(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def _multiset(rows):
    return Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("query", [
    fertility.document_quality, token_counts.document_token_counts, url_filter.page_verdicts, toxicity.document_toxicity,
    topk.nearest_embeddings, near_duplicates.document_classes, mixture.document_mixture, secrets.document_secrets,
    word_bpe.document_round_trip, shards.document_shards])
def test_empty_tables_give_empty_results(spark, empty, query):
    assert query(spark, empty).count() == 0


def test_quality_counts(spark, docs):
    def counts(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered),
                len(w) < 50 or 100 * len(covered) > 50 * len(w))

    got = fertility.document_quality(spark, docs)
    assert got.where("kept and base_failed").count() == 0
    assert _multiset(got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()) \
        == Counter((r.doc_id, *counts(r.text)) for r in _texts(spark, docs))


def _kept(t, lang):
    return fertility.judge(t, lang, [text.tokenizer_path(name) for name in fertility.VOCABULARIES])[-1]


def test_fertility_tells_noise_from_prose():
    good = "The committee will publish its findings on water quality in the spring of next year. " \
           "Members of the public may comment until then, and every comment gets an answer within a month. " \
           "Towns along the river have asked for new filters, better maps and more frequent tests of wells, " \
           "while farmers want clear limits that they can plan for before sowing begins."
    noise = " ".join(f"{w}%#$" for w in good.split())
    assert [_kept(t, "en") for t in (good, noise)] == [True, False]


@pytest.mark.parametrize("topic", ["assignment", "objects", "naming", "execmodel", "customization", "import"])
def test_fertility_keeps_manuals(topic):
    # Indented prose with many articles, commas and repeated terms.
    manual = topics[topic]
    for lang in ("en", None):
        assert _kept(manual, lang)


def test_fertility_keeps_legal_prose():
    # Invented terms in the manner of a licence.
    terms = """
       2. Grant of Rights. Subject to the terms and conditions of this Agreement, each Author hereby grants to You a
          perpetual, worldwide, non-exclusive, no-charge, royalty-free right to copy, change, show, and pass on the Work
          and any such changed Work, in source or in object form.

       3. Notices. You must give any other recipients of the Work a copy of this Agreement, and You must keep, in the
          source form of any changed Work, all notices of the Work, other than those notices that do not belong to any
          part of the changed Work, and You must mark the files that You changed, and the date of any such change."""
    assert _kept(terms, "en")


def test_fertility_rejects_menu_items_between_bars():
    # Invented menus: varied words, but a bar after every one or two of them.
    prose = {
        "fr": "accueil produits services contact panier livraison retours paiement boutique magasins nouvelles promotions "
              "cuisine jardin maison enfants sport voyage musique livres films jeux photo informatique bureau mode beauté "
              "santé animaux bricolage voiture moto assurance banque emploi formation presse partenaires aide plan",
        "es": "inicio productos servicios contacto carrito envíos devoluciones pagos tienda locales noticias ofertas cocina "
              "jardín hogar niños deporte viajes música libros películas juegos fotografía informática oficina moda belleza "
              "salud mascotas bricolaje coches motos seguros bancos empleo formación prensa socios ayuda mapa"}
    for lang, items in prose.items():
        menu = " | ".join(items.split())
        assert not _kept(menu, lang)


def test_token_counts_and_cache(spark, docs, tmp_path):
    library = text.library_tokenizer(text.tokenizer_path("byte_bpe_50k.json"))
    want = Counter((r.doc_id, len((r.text or "").encode()), n := len(library.encode(r.text or "", add_special_tokens=False).ids), n > 1024)
                   for r in _texts(spark, docs))
    cache = str(tmp_path / "cache")
    for _ in range(2):
        assert _multiset(token_counts.document_token_counts(spark, docs, cache).collect()) == want
    runs = [spark.read.parquet(str(p)).count() for p in (tmp_path / "cache").glob("version=*/run=*")]
    assert sorted(runs) == [0, len({r.text or "" for r in _texts(spark, docs)})]  # nothing is encoded twice


def test_ledger_folder_from_the_session(spark, docs, tmp_path):
    spark.conf.set(ledger.SETTING, str(tmp_path))
    try:
        first, second = (_multiset(query(spark, docs).collect()) for query in [secrets.document_secrets] * 2)
        token_counts.document_token_counts(spark, docs).count()
    finally:
        spark.conf.unset(ledger.SETTING)
    runs = [spark.read.parquet(str(p)).count() for p in tmp_path.glob("version=*/run=*")]
    distinct = len({r.text or "" for r in _texts(spark, docs)})
    assert first == second and sorted(runs) == [0, distinct, distinct]


def test_secret_spans(spark):
    # Invented credentials.
    samples = ["password = 'hunter22' x", "Token:abc", "apikey:a.b-c=d token=zzzzzz", "AKIA" + "A1" * 8, "AKIAAAA", "é" + "0f" * 12 + "g", None]
    df = spark.createDataFrame(list(enumerate(samples)), "id int, text string")
    got = {r.id: r.s for r in secrets.find_secrets(df).select("id", secrets.span_list(F.col("spans")).alias("s")).collect()}
    assert got == {0: "assign:0:20", 1: "", 2: "assign:0:14,assign:15:27", 3: "access:0:20", 4: "", 5: "hex:1:25", 6: ""}
    assert secrets.scan("paſſword=abcdefgh") == []  # other letters that fold to ASCII do not count
    redacted = secrets.redact(df.select("id", "text", F.length("text").alias("n_chars"))).orderBy("id").collect()
    assert [(r.text, r.n_chars) for r in redacted[:2]] == [("[secret]' x", 11), ("Token:abc", 9)] and redacted[6].text is None


def test_no_part_of_a_private_key_survives(spark):
    # Invented keys.
    body = "\n".join(["MIIBkeyBody+/" * 4] * 3)
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C3D\n\n"
    key = lambda kind, inner: f"-----BEGIN {kind}-----\n{inner}\n-----END {kind}-----"
    keys = [key("RSA PRIVATE KEY", headers + body), key("PGP PRIVATE KEY BLOCK", f"Version: x-1\n\n{body}\n=aB1c"),
            key("PRIVATE KEY", body)]
    cut = f"-----BEGIN RSA PRIVATE KEY-----\n{headers}{body}\n"
    public = key("CERTIFICATE", "abc")
    texts = [f"before {k} after - all" for k in keys] + [cut + public, f"{keys[0]}\n{keys[1]}"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = [r.text for r in secrets.redact(df).orderBy("id").collect()]
    assert got == ["before [secret] after - all"] * 3 + ["[secret]" + public, "[secret]\n[secret]"]


def test_text_about_keys_keeps_its_prose(spark):
    # Invented texts that name the markers of a key without holding one.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    prose = "a file of this kind starts with the marker, then come many lines of letters and digits. " * 8
    texts = [f"Look for {begin} since {prose}", f"Everything between {begin} and {end} is secret: {prose}",
             f"{begin}\n{prose}\n{end}", f"Note: {begin}\nNote: {prose}"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for got, text_ in zip([r.text for r in secrets.redact(df).orderBy("id").collect()], texts):
        assert prose.strip() in got and len(got) > len(text_) - 80


def _spans_by_hand(t):
    """Base spans found letter by letter, without regular expressions."""
    found, letters = [], "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = lambda allowed, start: next((j for j in range(start, len(t)) if t[j] not in allowed), len(t))
    lower = "".join(chr(ord(c) + 32) if c in letters else c for c in t)
    value = letters + letters.lower() + "0123456789+/_.=-"
    i = 0
    while i < len(t):
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if lower.startswith(n, i)), None)
        if name:
            j = i + len(name)
            j += t[j:j + 1] in ("'", '"')
            j = runs(" ", j)
            if t[j:j + 1] in (":", "="):
                j = runs(" ", j + 1)
                j += t[j:j + 1] in ("'", '"')
                end = runs(value, j)
                if end > j:
                    if end - j >= 6:
                        found.append((i, 0, end, "assign"))
                    i = end
                    continue
        i += 1
    for order, kind, start, allowed, least in ((1, "access", "AKIA", letters + "0123456789", 20), (2, "hex", "", "0123456789abcdef", 24)):
        i = 0
        while i < len(t):
            end = runs(allowed, i + len(start)) if t.startswith(start, i) else i
            if end > i + len(start):
                if end - i >= least:
                    found.append((i, order, end, kind))
                i = end
            else:
                i += 1
    return sorted(found)


def test_base_secrets_match_a_search_by_hand(spark, tmp_path):
    # Random strings of made-up credentials and of their pieces.
    draw = random.Random(5)
    pieces = ["password", "Secret", "API_KEY", "apikey", "token", "=", ":", " ", "'", '"', "abc123", "x", "AKIA", "A1B2C3D4E5F6G7H8", "0123456789abcdef", "é", "\n"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 40))) for _ in range(400)] + [None, ""]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    for i, t in enumerate(texts):
        want = _spans_by_hand(t or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in want)
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), t
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(k == w[3] for w in want) for k in secrets.BASE)


def test_word_encoding_matches_the_library(spark, docs):
    path = text.tokenizer_path("word_bpe_49k.json")
    library = text.library_tokenizer(path)

    def digests(t):
        ids = library.encode(t or "", add_special_tokens=False).ids
        return (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest())

    assert _multiset(word_bpe.document_round_trip(spark, docs).collect()) \
        == Counter((r.doc_id, *digests(r.text)) for r in _texts(spark, docs))


def test_plain_characters_are_normalised_as_the_library_does(tmp_path):
    path = text.tokenizer_path("word_bpe_49k.json")
    transducer.compile_lexicon({}, str(tmp_path / "none.npy"))
    encoder = word_bpe.Encoder(path, str(tmp_path / "none.npy"))
    samples = [f"a{chr(c)}b 1{chr(c)}{chr(c)} {chr(c)}2 .{chr(c)}!" for c in range(0x2100) if word_bpe._PLAIN.fullmatch(chr(c))]
    want = text.library_tokenizer(path).encode_batch(samples, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids, _ in encoder.encode(samples)] == [e.ids for e in want]


def test_encoder_keeps_decoded_texts_only_where_they_are_wanted(tmp_path):
    path, lexicon = text.tokenizer_path("word_bpe_49k.json"), str(tmp_path / "none.npy")
    transducer.compile_lexicon({}, lexicon)
    samples = ["Some plain words, and more words.", "", None]
    both, ids_only = word_bpe.Encoder(path, lexicon), word_bpe.Encoder(path, lexicon, decodes=False)
    assert list(ids_only.encode(samples)) == [(ids, None) for ids, _ in both.encode(samples)]
    assert "plain" in both.decoded and "plain" not in ids_only.decoded


def test_transducer_shares_states(tmp_path):
    entries = {b"tap": [1], b"taps": [2, 3], b"top": [4], b"tops": [], b"": [9]}
    assert len(transducer.minimal_automaton(sorted(entries))) == 6  # ends, s, p, a or o, t, start
    transducer.compile_lexicon(entries, str(tmp_path / "words.npy"))
    found = transducer.Transducer(str(tmp_path / "words.npy")).lookup([*entries, b"ta", b"tapss", b"x"])
    assert found == [*entries.values(), None, None, None]


def test_shards(spark, docs):
    rows = shards.document_shards(spark, docs).collect()
    source = _texts(spark, docs)
    assert _multiset((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in source)
    for s in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    groups = Counter()
    for r in source:
        groups[int(hashlib.sha256((r.text or "").encode()).hexdigest()[:15], 16)] += len((r.text or "").encode()) + 1
    sizes = [groups[k] for k in sorted(groups)]

    def needed(capacity):
        count, room = 1, capacity
        for s in sizes:
            count, room = (count, room - s) if s <= room else (count + 1, capacity - s)
        return count

    least = next(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= 8)
    loads = Counter()
    for r in rows:
        loads[r.shard] += r.size
    assert max(loads.values()) == least


def test_mixture_meets_its_targets(spark, docs):
    rows = mixture.document_mixture(spark, docs).collect()
    assert _multiset(rows) == _multiset(mixture.document_mixture(spark, docs).collect())
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
        assert r["size"] * int(r.target / max(r.source_size, 1)) <= r.taken <= 2 * r["size"]
    total = sum(r["size"] for r in rows)
    caps = {s: 2 * sum(r["size"] for r in x) for s, x in by_source.items()}
    weight, left, want = dict(zip(["a", "b", "c", None], [3, 1, 2, 3])), 1.5 * total, {}
    while left > 1e-9 and len(want) < len(caps):
        level = left / sum(w for s, w in weight.items() if s not in want)
        over = [s for s in caps if s not in want and level * weight[s] > caps[s]]
        want.update({s: caps[s] for s in over} if over else {s: level * w for s, w in weight.items() if s not in want})
        left = 1.5 * total - sum(want.values())
    for s, x in by_source.items():
        assert abs(x[0].target - want[s]) < 1e-6
        assert abs(sum(r.taken for r in x) - want[s]) <= max(r["size"] for r in x)


def test_top_k_is_exact(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-3, 4, (300, 4)).tolist() + [[0, 0, 0, 0]] * 40 + [[10**9, 1, 0, 0]]
    ids = [*range(340), 20]  # a repeated id
    df = spark.createDataFrame(list(zip(ids, vectors)), "vec_id bigint, v array<bigint>")
    want = Counter()
    for i, v in enumerate(vectors):
        if ids[i] % 20 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), ids[j]) for j, w in enumerate(vectors) if j != i)[:7]
            want.update((ids[i], n, j, -s) for n, (s, j) in enumerate(scored, 1))
    assert _multiset(topk.top_k(df, F.col("vec_id") % 20 == 0, 7).collect()) == want


def test_near_duplicates_match_brute_force(spark):
    base = _prose(7, 120).split()
    rows = [(i, " ".join(base[:i] + ["new"] * (i % 3) + base[i:])) for i in range(1, 60)]
    rows += [(200 + i, _prose(i + 50, 60)) for i in range(20)] + [(300 + i, rows[5][1]) for i in range(40)]
    rows += [(400, None), (401, ""), (402, " "), (403, "hi"), (404, "hi"), (404, "hi")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    bags = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(bags):
        for j in range(i):
            if a and len(a & bags[j]) >= 0.8 * len(a | bags[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    got = near_duplicates.duplicate_classes(df).select("doc_id", "class_id").collect()
    assert _multiset(got) == Counter((doc, least[find(i)]) for i, (doc, _) in enumerate(rows))
    assert near_duplicates.keep_one(df).count() == len({find(i) for i in range(len(rows))})


def test_pairs_are_left_out_only_when_not_similar(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        # Two bags that differ in a few shingles and in how often they hold some of them.
        base = rng.integers(0, 40, rng.integers(1, 60))
        a, b = (np.concatenate([rng.permutation(base)[rng.integers(0, 1 + len(base) // 5):], rng.integers(40, 60, rng.integers(0, 4))])
                for _ in range(2))
        a, b = a << i % 12, b << i % 12  # shifted far, many shingles share a bit of the outlines
        if len(a) and len(b):
            rows.append((a.tolist(), b.tolist(), len(set(a.tolist())), len(set(b.tolist())), near_duplicates.probability_jaccard(a, b)))
    df = spark.createDataFrame(rows, "bag_a array<int>, bag_b array<int>, kinds_a int, kinds_b int, similarity double")
    outline = F.pandas_udf(near_duplicates._outline, "bits array<bigint>, hidden int")
    df = df.withColumn("outline_a", outline("bag_a")).withColumn("outline_b", outline("bag_b"))
    got = df.select("similarity", near_duplicates.may_be_similar(0.8).alias("kept")).collect()
    assert all(r.kept for r in got if r.similarity >= 0.8)
    assert any(r.similarity >= 0.8 for r in got) and any(not r.kept for r in got)


def test_signatures_estimate_probability_jaccard():
    a, b = "p q r s t " * 6 + _prose(1, 60), "p q r s t " * 2 + _prose(1, 60)
    parts = near_duplicates.shingles([a, b])
    signed = near_duplicates.signatures(2, *parts, 4096)
    bags = [np.repeat(parts[1][parts[0] == i], parts[2][parts[0] == i]) for i in (0, 1)]
    assert abs((signed[0] == signed[1]).mean() - near_duplicates.probability_jaccard(*bags)) < 0.03


def test_url_rules_and_hosts(spark):
    pages = [(1, "http://WWW.Example.NET/en/a?x", None), (2, "https://a.net/b", None), (3, "http://b.example.com/de/", None),
             (4, "x.org/fr/", None), (5, None, None), (6, "http://c.org/fr/#y", '<a href="//spam.net/x">'), (7, "http://a.net", None),
             (8, "http://friend.io/", "<a href='http://a.net/b'>"), (9, "http://clean.io/p", "<a href='/x'>")]
    df = spark.createDataFrame(pages, "page_id int, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(df).collect()}
    assert got[1] == ("www.example.net", "/en/a", "example.net/en/", "allow") and got[2] == ("a.net", "/b", "net/", "block")
    assert got[3] == ("b.example.com", "/de/", "example.com/de/", "block") and got[6][2:] == ("org/fr/", "allow")
    assert got[4] == got[5] == ("", "", None, "allow")
    assert got[9] == ("clean.io", "/p", None, "allow")


def test_columns_of_pages_with_clashing_names(spark):
    df = spark.createDataFrame([("http://a.net/b", None, "mine", 7, "kept")], "url string, html string, trust string, host int, more string")
    got = url_filter.judge_pages(df).first()
    assert (got.host, got.trust, got.more, got.verdict) == ("a.net", 0.0, "kept", "block")


def test_ranks_match_dense_matrices(spark):
    draw = np.random.default_rng(4)
    links = draw.random((30, 30)) < 0.08  # from row to column
    np.fill_diagonal(links, False)
    weight = np.where(draw.random(30) < 0.3, draw.random(30), 0)
    degree = links.sum(1)
    passed = 0.85 * links.T / np.maximum(degree, 1)
    ranks = start = 0.15 * degree * np.array([weight, np.ones(30)])
    for _ in range(5):
        ranks = start + ranks @ passed.T
    part, whole = ranks @ passed.T
    want = np.where(whole > 0, 0.85 * part / np.where(whole > 0, whole, 1) + 0.15 * weight, weight)
    edges = spark.createDataFrame([(str(a), str(b)) for a, b in np.argwhere(links)], "source string, target string")
    seeds = spark.createDataFrame([(str(i), float(w)) for i, w in enumerate(weight) if w], "host string, weight double")
    got = {int(r.host): r.share for r in url_filter.spread(edges, seeds, rounds=6).collect()}
    assert np.allclose([got.get(i, 0.0) for i in range(30)], want)


@pytest.mark.parametrize("size", [5, 500])
def test_link_farms_are_blocked_at_any_size(spark, size):
    # Invented hosts; the rules block all of .net.
    link = lambda *hosts: "".join(f"<a href='http://{h}/'>" for h in hosts)
    bad = [f"bad{i}.net" for i in range(5)]
    pages = [(h, None) for h in bad] + [(f"farm{i}.io", link(*bad)) for i in range(size)] \
        + [(f"sub{i}.farm.io", link(*bad)) for i in range(size)] \
        + [("clean.io", None), ("shop.clean.io", link("clean.io")), ("news.io", link(bad[0], "a.io", "b.io", "c.io", "d.io"))]
    df = spark.createDataFrame([(f"http://{h}/", html) for h, html in pages], "url string, html string")
    got = {r.host: r.verdict for r in url_filter.judge_pages(df).collect()}
    assert {h for h, verdict in got.items() if verdict == "allow"} == {"clean.io", "shop.clean.io", "news.io"}


def test_toxicity_tolerates_inserted_characters():
    # Invented texts; "grobnak" stands for an insult.
    texts = [_prose(i, 40) + (" grobnak " if i % 4 == 0 else " ") + _prose(i + 1000, 10) for i in range(240)]
    model = toxicity.train(texts, [i % 4 == 0 for i in range(240)])
    probe = ["you grobnak", "you g.r.o.b.n.a.k", "you grob-nnak", "g r o b n a k", _prose(5000, 80), "", None]
    worst = np.array(list(toxicity.worst_of(probe, model, {})))
    assert (model.probability(worst) >= 0.5).tolist() == [True] * 4 + [False] * 3


def test_a_process_keeps_only_its_latest_encoder(tmp_path, monkeypatch):
    import weakref

    from lakemask.llm import text, word_bpe
    from lakemask.llm.transducer import compile_lexicon

    monkeypatch.setattr(word_bpe.SparkFiles, "get", lambda name: str(tmp_path / name))
    path = text.tokenizer_path("word_bpe_49k.json")
    for name in ("one.npy", "two.npy"):
        compile_lexicon({b"word": word_bpe.WordVocabulary(path).merge(b"word")}, str(tmp_path / name))
    text.rank_encoding(text.tokenizer_path("byte_bpe_50k.tiktoken"))
    first = weakref.ref(word_bpe._encoder(path, "one.npy"))
    assert first() is word_bpe._encoder(path, "one.npy")
    assert text.rank_encoding.cache_info().currsize == 0
    ids = [x for x, _ in word_bpe._encoder(path, "two.npy").encode(["word"])]
    assert first() is None and len(ids[0]) == 4 * len(word_bpe.WordVocabulary(path).merge(b"word"))


def test_encoder_hands_over_long_texts_in_parts(tmp_path):
    path, lexicon = text.tokenizer_path("word_bpe_49k.json"), str(tmp_path / "none.npy")
    transducer.compile_lexicon({}, lexicon)
    encoder = word_bpe.Encoder(path, lexicon, decodes=False)
    parts = list(word_bpe._parts(encoder.encode(["word " * 600_000] * 4 + [None, "word"])))
    sizes = [len(ids) for part in parts for ids in part]
    assert sizes == [600_000 * sizes[5]] * 4 + [0, sizes[5]]
    assert len(parts) > 1 and all(sum(ids.nbytes for ids in part[:-1]) <= word_bpe.PART for part in parts)
