"""Operators on single texts, against plain Python on small rows."""

import random
import re
import time
import zipfile
from hashlib import sha256

import pytest

from candela.llm import chat_format, html_extraction, quality_rules, secret_scan, url_filters, warc_packages

DOCS = "doc_id long, text string, source string, kept string"


def test_quality_measures_and_verdicts(spark):
    long = " ".join(f"w{i}" for i in range(30))
    loop = "a b c d e f g h " * 4
    texts = [long, loop, None, "", f"é# {long}\nx y\nx y\n\n", "a b c d e f g h " * 1000 + long, long]
    docs = spark.createDataFrame([(i, t, "s" if i % 2 else None, "clash") for i, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r for r in quality_rules.judge_documents(docs, max_host_rate=0.95).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, w in enumerate(windows) if len(words) < 1000 and windows.count(w) > 1 for j in range(8)}
        lines = [x for x in (t or "").split("\n") if x.strip()]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in t or "")
        if len(words) < 1000:
            assert r.n_repeat_words == len(covered)
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words)) and r.kept == (not r.base_failed)


def test_failing_host_takes_its_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, good if i % 10 == 0 else "short", "bad", "") for i in range(200)]
    rows += [(1000 + i, good, f"good{i % 20}", "") for i in range(400)] + [(5000, "short", "tiny", "")]
    judged = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert not judged[0].kept and not judged[0].base_failed
    assert all(judged[1000 + i].kept for i in range(400))
    assert quality_rules.judge_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_symbols_and_repeated_lines_fail_documents_and_hosts(spark):
    # Texts made up for the test; the first two imitate damaged pages.
    words = [f"w{i}" for i in range(60)]
    symbols, lines = " ".join(w + "$$$" for w in words), " ".join(words) + "\nx y" * 4
    table, poem = "\n".join(f"| {a} | {b} |" for a, b in zip(words, words[1:], strict=False)), " ".join(words) + "\nx y\nz\nx y"
    rows = [(i, t, "good", "") for i, t in enumerate([symbols, lines, table, poem])]
    rows += [(10 + i, poem, "good", "") for i in range(40)] + [(100 + i, symbols if i % 10 else poem, "bad", "") for i in range(200)]
    judged = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert [judged[i].kept for i in range(4)] == [False, False, True, True] and all(judged[10 + i].kept for i in range(40))
    assert not any(judged[i].base_failed for i in judged) and not any(judged[100 + i].kept for i in range(200))


def test_url_rules(spark):
    urls = {
        "http://A.Example.net/en/x?q": ("example.net/en/", "allow"), "https://example.net/de/": ("net/", "block"),
        "https://x.org/fr/1": ("org/fr/", "allow"), "https://x.org/fr": (None, "allow"), "http://net": (None, "allow"),
        "http://internet/en/": (None, "allow"), None: (None, "allow"), "no scheme.net/": (None, "allow"),
        "http://example.com/de/" + "a/" * 5000: ("example.com/de/", "block"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] * 2, "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_filters.RULES, "host string, path string, verdict string")
    rows = url_filters.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(urls)
    assert {(r.page_id, r.rule, r.verdict) for r in rows} == {(i, *v) for i, v in enumerate(urls.values())}
    assert {r.path for r in rows if r.page_id == 0} == {"/en/x"} and {r.host for r in rows if r.page_id == 0} == {"a.example.net"}
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0


def test_secret_spans_equal_regular_expressions():
    # Fragments made up for the test; none is a real credential.
    parts = ["token", "TOKEN", "api_key", "secret", "=", ":", " ", '"', "==", "AKIA", "AKIAAKIA", "ABCDEFGH1234", "abcdef0123456789", "zz=", "value12345", "é"]
    named = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rng, scan = random.Random(3), secret_scan.Scanner(secret_scan.RULES)
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        expected = [(m.start(), 0, m.end()) for m in named.finditer(text) if len(m[2]) >= 8]
        expected += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
        data = text.encode()
        found = [(len(data[:a].decode()), k, len(data[:b].decode())) for a, k, b in scan.spans(data) if k < 3]
        assert found == sorted(expected), text


def test_scanning_takes_time_in_proportion():
    # Made up for the test: a credential inside another, then a long run that could belong to either.
    scanner, text = secret_scan.Scanner(secret_scan.RULES), b"password=token= " + b"x" * 300_000
    began = time.perf_counter()
    plain = scanner.spans(b"x y " * 75_000)
    middle = time.perf_counter()
    found = scanner.spans(text)
    assert plain == found == [] and time.perf_counter() - middle < 20 * (middle - began) + 1


def test_secret_report_rows(spark):
    # Made-up values in the shape of credentials.
    docs = spark.createDataFrame([(1, "é token=abcdefgh1 x", "s", ""), (2, None, "s", ""), (2, "", "s", "")], DOCS)
    rows = sorted(map(tuple, secret_scan.secret_report(docs).collect()))
    assert rows[0] == (1, 1, 0, 0, sha256(b"assign:2:17").hexdigest(), "assign:2:17")
    assert rows[1] == rows[2] == (2, 0, 0, 0, sha256(b"").hexdigest(), "")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""), ("", ""), ("just  text", "just text"), ("<p>a<p>b &amp; c", "a\nb & c"),
        ("<nav><a>x, y</a></nav><article><h1>T</h1><p><b>One,\n two<br>three<p>x<script>var a='</p>'</script></article><footer>f</footer>", "T\nOne, two three\nx"),
        ("<div id='sidebar'><p>menu, a, b</p></div><div><h2>T</h2><p>One, two, three.</p></div><div class='comments'><p>Nice, nice, very, nice</p></div>", "T\nOne, two, three."),
        ("<article><p>x</p><div class='comments'><article><p>hey, a, b, c</p></article></div></article>", "x"),
        ("<div class=notice><article><p>a</p></article></div>", "a"),
        ("<div>" * 3000 + "deep", "deep"),
    ],
)
def test_main_text(html, text):
    assert html_extraction.main_text(html or "") == text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<article class="post category-advertising"><p>a</article>', "a"),
        ('<article class="has-sidebar"><div class="header"><h1>T</h1></div><p>a</article>', "T\na"),
        ('<div class="content with-sidebar"><p>One, two</div><div class="site-footer">f</div>', "One, two"),
        ('<form><div class="sidebar-right"><nav>n</nav><article><p>a</article></div></form>', "a"),
        ('<form><div class="promo"><p>One long paragraph.</div><div class="comments"><p>Very, very, very long, and, more</div></form>', "One long paragraph."),
        ('<article><form><p>One long paragraph.</form><p>b</article>', "One long paragraph.\nb"),
        ('<article><p>a</article><div class="sidebar"><p>Long, longer, longest</div>', "a"),
        ('<article><p>a<article class="comment"><p>Nice, very nice</article></article>', "a"),
    ],
)
def test_article_is_not_dropped_by_its_names(html, text):
    assert html_extraction.main_text(html) == text


@pytest.mark.parametrize(
    ("attributes", "shown"),
    [
        ('href="/hidden-gems"', True), ('title="A hidden valley"', True), ('href="/x?id=menu"', True), ("href=/a/hidden/b", True),
        ('data-hidden="x" alt=\'class="menu"\'', True), ('data-id="menu" title="style=display:none"', True), ("title='' hidden", False),
        ('title="a>b"class="menu"', False), ("ID = menu", False), ('aria-hidden="true"', False), ('STYLE="Display: none"', False),
    ],
)
def test_only_an_elements_own_attributes_hide_it(attributes, shown):
    text = f"<article><p>One, two, three, <span {attributes}>four</span></article>"
    assert html_extraction.main_text(text) == "One, two, three," + " four" * shown


LONG = "A paragraph without any commas that goes on and on. " * 9


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"<div><div>{f'<p>{LONG}' * 5}</div><div><p>{LONG}</div></div>", [LONG] * 6),
        (f"<div><h4>T</h4><div>{f'<p>{LONG}' * 3}</div><ul><li>x<li>y</ul><table><tr><td>z</table><h5>U</h5></div>", ["T", *[LONG] * 3, "x", "y", "z", "U"]),
        (f"<h1>T</h1><div><div><p>{LONG}<p>{LONG}</div></div><div><div><p>{LONG}</div></div>", ["T", *[LONG] * 3]),
        (f"See <a>this</a> first<div><p>{LONG}</div><a>Home</a> | <a>News</a><ul><li><a>More</a></ul>", ["See this first", LONG]),
    ],
)
def test_all_parts_of_an_article_without_its_own_element(html, text):
    assert html_extraction.main_text(html).split("\n") == [t.strip() for t in text]


@pytest.mark.parametrize("name", [
    "user-comments", "reader-comments", "post-comments", "article-comments", "commentlist", "fb-comments", "adsbygoogle", "google-ad",
    "article-advert", "sponsored-content", "entry-footer", "page-footer", "post-navigation",
])
def test_last_word_of_a_name_marks_an_aside(name):
    aside = f'<div class="{name}"><p>Not part of it, of course.</p></div>'
    article = "<article><p>First, a long enough sentence.</p>{}<p>Second, another long sentence.</p></article>"
    text = "First, a long enough sentence.\nSecond, another long sentence."
    assert html_extraction.main_text(f"<body>{article.format(aside)}</body>") == text
    assert html_extraction.main_text(f"<body>{article.format('')}{aside}</body>") == text


def test_stray_end_tags_cost_little():
    began = time.perf_counter()
    assert html_extraction.main_text("<b>" * 50_000 + "text" + "</i>" * 100_000) == "text"
    assert time.perf_counter() - began < 10


def test_ids_stay_exact_beside_a_missing_one(spark):
    rows = [(i, 0, "user", "hi") for i in (None, 2**60 + 1, 2**60 + 3)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r.conv_id for r in chat_format.conversation_digests(turns).collect()} == {None, 2**60 + 1, 2**60 + 3}


def test_extracted_rows(spark):
    pages = spark.createDataFrame([(1, None, "<p>é"), (1, "u", None)], "page_id long, url string, html string")
    assert {tuple(r) for r in html_extraction.extract_articles(pages).collect()} == {(1, None, "é", 1), (1, "u", "", 0)}


def test_chat_round_trip(spark):
    # Made-up turns that imitate the format's own control strings.
    odd = ["\\### Assistant: </turn> ok", "\n</turn>\n<turn \"user\">\n", "\\</turn>", "", None, "é\\"]
    rows = [(c, t, "assistant" if t % 2 else "user", odd[(c + t) % len(odd)]) for c in range(6) for t in range(4)]
    turns = spark.createDataFrame([*rows, (None, None, None, None)], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    for c in range(6):
        own = [(r[2], r[3] or "") for r in rows if r[0] == c]
        loss = "".join(text for role, text in own if role == "assistant")
        digest = sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert tuple(found[c])[1:5] == (4, digest, len(loss), sha256(loss.encode()).hexdigest())
    assert found[None].n_turns == 1


def test_template_language():
    render = chat_format.compile_template("{{ 'a' ~ 1 }}{% if not x.on %}{{ x.y | upper }}{% else %}no{% endif %}{% generation %}g{% endgeneration %}")
    assert render({"x": {"y": "q"}}) == ("a1Qg", [(3, 4)])
    for bad in ("{% if x %}", "{{ x.__class__() }}", "{{ x | open }}", "{% endfor %}", "{{ 'a' 'b' }}"):
        with pytest.raises(chat_format.TemplateError):
            chat_format.compile_template(bad)


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_members(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 3)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as z:
        z.comment = b"PK remark"
        z.writestr("one", b"first")
        z.writestr("é/two", b"second member")
    with open(path, "rb") as file:
        members = warc_packages.zip_members(file, path.stat().st_size)
        for name, content in (("one", b"first"), ("é/two", b"second member")):
            file.seek(warc_packages.stored_at(file, members[name]))
            assert file.read(members[name].length) == content


def test_archive_round_trip(spark, tmp_path, monkeypatch):
    pages = [(1, "http://a/é x", "same"), (5, None, "same"), (3, "u", "sämé"), (4, "u", None), (9, "u", ""), (6, "u", "x\r\n\r\ny" * 50_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = warc_packages.read_packages(warc_packages.write_packages(df, f"file://{tmp_path}/packages")).collect()
    found = {int(r.record_id.rpartition(":")[2]): r for r in records}
    assert len(records) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), warc_packages.digest_of(payload))
        assert found[page].payload == (None if page in (1, 4) else payload)
    assert {p: r.refers_to for p, r in found.items() if r.record_type == "revisit"} == {1: "urn:page:5", 4: "urn:page:9"}
    none = warc_packages.write_packages(df.limit(0), f"file://{tmp_path}/none")
    assert warc_packages.read_packages(none).count() == 0
