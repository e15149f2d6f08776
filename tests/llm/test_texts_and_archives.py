import gzip
import hashlib
import random
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import pytest

from tagpulse.llm import quality
from tagpulse.llm.html_text import extracted, main_text
from tagpulse.llm.warc import gzip_member, read_archives, write_archives
from tagpulse.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_measures(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_brute_force(documents, odd_documents):
    draw = random.Random(4)
    texts = ["".join(draw.choices(["a", "b", "é", "#", "c|", " ", "  ", "\n", "\t", "\r", "\x0b", " ", "\U0001f600"],
                                  [5, 5, 1, 1, 1, 9, 1, 3, 1, 1, 1, 1, 1], k=draw.randint(0, 300))) for _ in range(300)]
    texts += ["a a a", "a a a a", "a b c a b c", "a b c x a b c a b"]
    docs = documents([(i, text, "en", "a") for i, text in enumerate(texts)]).union(odd_documents)
    for r in quality.ledger(docs).collect():
        assert tuple(r[c] for c in quality.MEASURES[:5]) == brute_measures(r["text"]), r["text"][:100]


def test_policies_and_ablations(documents, clashing):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good, "en", "a"), (2, "short", "en", "a"), (3, "again and again " * 40, "en", "a"),
            (4, " ".join(w + "#" for w in good.split()), "en", "a"), (5, good.upper() , "en", "a"), (6, "a b c " * 3, "en", "a")]
    ledger = quality.ledger(documents(rows))
    kept = {r["doc_id"]: (r["base"], r["v1"]) for r in ledger.select(
        "doc_id", quality.passes("base").alias("base"), quality.passes("v1").alias("v1")).collect()}
    assert kept == {1: (True, True), 2: (False, False), 3: (False, False), 4: (True, False), 5: (True, False), 6: (False, False)}
    effect = {r["rule"]: (r["failed"], r["rejected_alone"]) for r in quality.ablations(ledger, "base").collect()}
    assert effect == {"few_words": (2, 1), "repeated_runs": (2, 1)}
    odd = quality.ledger(clashing)
    assert odd.count() == 10 and {r["words"] for r in odd.collect()} == {"kept"}
    assert quality.ledger(documents([])).count() == 0


BODY = ("The committee said on Monday that it had read all of the letters and that an answer to each of them would be "
        "sent by the end of the week, as it had promised.")

#: A made-up page with everything around an article that a site may have.
PAGE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var a = "</p><p>{BODY}</p>";</script></head>
<body class="has-sidebar"><header><h2>Daily Site</h2></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice">{BODY}</div><div id='ad-top'>{BODY}</div><aside><p>{BODY}</p></aside>
<article><header><h1>Letters &amp; answers</h1></header><p>{BODY}<br>So&nbsp;there
 was   no doubt.<p><b>Fine.<p>{BODY} &lt;b&gt; &#233;<!-- <p>no</p> --><form><p>{BODY}</p><textarea>x</textarea></form>
<p>Short end.</p><section class="comments"><article><p>{BODY}</p></article></section></article>
<footer>&copy; Site. {BODY}</footer>"""


def test_article_is_found_between_everything_else(spark, documents):
    want = ["Letters & answers", f"{BODY} So there was no doubt.", "Fine.", f"{BODY} <b> é", "Short end."]
    assert main_text(PAGE).split("\n") == want
    plain = f"<div><a href=x>Home</a> <a href=y>More</a></div><p>Intro.</p><p>{BODY}</p><p>Bye.</p><p><a href=z>Next page of this</a></p>"
    assert main_text(plain).split("\n") == ["Intro.", BODY, "Bye."]
    pages = [None, "", "no markup at all", "<", "<p", "<a href='x>y", "<!-- open", "<script>var x", "<article>A.</article>",
             "<p>" * 5000 + "deep", PAGE * 40]
    docs = documents([(i, page, None, None) for i, page in enumerate(pages)])
    got = {r["doc_id"]: r["t"] for r in docs.select("doc_id", extracted(docs.text).alias("t")).collect()}
    assert [got[i] for i in (0, 1, 2, 6, 7, 8, 9)] == ["", "", "no markup at all", "", "", "A.", "deep"]
    assert got[10].split("\n") == want * 40


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><main><p>{}</p></main><div class='sidebar'><p>{}</p></div></div>",
    "<div class='no-sidebar'><div id='menu-open'><article><p>{}</p></article></div></div><p>Imprint</p>",
    "<main><div class='no-sidebar'><article><p>{}</p></article><div class='related'><article>More</article></div></div></main>",
    "<main><p>{}</p><div class='comments'><article class='comment-body'><p>{} {}</p></article></div></main>",
    "<div class='flex hidden md:block' data-id='ad'><p>{}</p></div><div hidden><p>{}</p></div><div aria-hidden=true>{}</div>",
    "<section title='The hidden valley'><p>{}</p></section><section class=a hidden><p>{}</p></section>"])
def test_words_in_names_and_values_do_not_hide_the_article(page):
    assert main_text(page.replace("{}", BODY)).replace("\nImprint", "") == BODY


@pytest.mark.parametrize("page", [
    "<article><a id='s1'/><p>{}</p></article>", "<a name=top><p>{}</p>", "<article><a href='#s1' /><p>{}</p></article>",
    "<p><a href=x>More</a> <a href=y>and more</p><p>{}</p>", "<p><a href=x>More of this<p>{}",
    "<ul><li><a href=x>More<li><a href=y>and more</ul><p>{}</p>", "<div><a href=x>More</div><p>{}</p>",
    "<p>{}</p><div><a href=http://a.example/><h3>More</h3><p>{}</p></a></div>"])
def test_only_links_count_as_linked_text(page):
    assert main_text(page.replace("{}", BODY)) == BODY


MENU = "<ul><li><a href=/a>%s</a><li><a href=/b>%s</a></ul>"


@pytest.mark.parametrize("page, text", [
    (MENU % ("Главная", "Новости") + "<p>{}</p>", "Вчера жители города собрались на площади, чтобы обсудить новый мост через реку и школу."),
    (MENU % ("Start", "Sport") + "<p>{}</p>", "Wczoraj mieszkańcy miasta zebrali się na placu, aby porozmawiać o nowym moście przez rzekę."),
    (MENU % ("ホーム", "ニュース") + "<p>{}</p>", "昨日、町の人々は広場に集まり、川に架かる新しい橋と学校について話し合った。"),
    ("<form id=site><nav>Menu of the site</nav><main><article><p>{}</p></article></main><footer>Imprint</footer></form>", BODY),
    ("<form id=site><div class=menu><a href=/a>Home</a></div><div><p>{}</p></div><footer>Imprint</footer></form>", BODY),
    ("<div class='widget page'><p>{}</p><div class=comments><p>Nice, " + BODY * 3 + "</p></div></div>", BODY)])
def test_pages_in_any_language_and_frame_keep_their_article(page, text):
    assert main_text(page.replace("{}", text)) == text


def test_notices_alone_are_no_article():
    assert main_text(f"<a href=/a>Home</a><div class='cookie-notice'><p>{BODY}</p></div>") == ""


@pytest.mark.parametrize("page", ["<article>x</article>" * 20_000, "<a " * 300_000, "<a '>'" * 150_000, "<a \"\"" * 100_000 + "'>'",
                                  "<div>" * 50_000 + "</section>" * 50_000, "<!x" * 300_000, "<div class=widget>x" * 20_000])
def test_broken_pages_take_time_in_proportion_to_their_length(page):
    begin = time.process_time()
    main_text(page)
    assert time.process_time() - begin < 10


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_read_back_what_was_written(spark, compression):
    long = "line\r\n\r\nWARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:0>\r\n\r\nü " * 40
    html = [long, long, long, "short", "short", None, "", long + "\r\n", long + "\r\n\r\n", "x" * 999, "x" * 999, "é" * 500, "é" * 500]
    rows = [(i, None if i == 3 else f"http://a.example/{i}\r\nX: y", page, "kept") for i, page in enumerate(html)]
    rows += [(None, None, long, "kept"), (12, "http://again", "é" * 500, "kept")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string").repartition(3)
    folder = run_folder(spark, "archive-test")
    archive = write_archives(pages, folder, compression=compression)
    read = read_archives(spark, folder, archive).collect()
    assert len(read) == len(rows)
    original = {2: None, 0: 2, 1: 2, 11: 12, 12: None}
    for r in read:
        payload = (html[r["page_id"]] if r["page_id"] is not None else long) or ""
        assert r["payload_bytes"] == len(payload.encode())
        assert r["payload_digest"] == hashlib.sha1(payload.encode()).hexdigest()
        assert r["refers_to"] == original.get(r["page_id"])
        assert r["record_type"] == ("revisit" if r["refers_to"] is not None else "response")
        assert r["payload"] == (None if r["record_type"] == "revisit" else payload)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        assert sorted(map(str, read)) == sorted(map(str, read_archives(spark, folder, archive).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    empty = run_folder(spark, "archive-test")
    assert read_archives(spark, empty, write_archives(pages.limit(0), empty)).count() == 0


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_no_record_is_lost_where_a_read_buffer_ends(spark, compression):
    pages = spark.range(20_000).selectExpr("id AS page_id", "concat('http://a.example/', id) AS url",
                                           "if(id % 2 = 0, repeat('same ', 300), '') AS html").coalesce(1)
    folder = run_folder(spark, "archive-test")
    archive = write_archives(pages, folder, compression=compression)
    # small buffers end at as many places in these files as the usual ones do in large files
    spark.conf.set("io.file.buffer.size", "4096")
    try:
        read = read_archives(spark, folder, archive)
        assert read.select("page_id").distinct().count() == read.count() == 20_000
        assert read.where("record_type = 'revisit'").count() == 9_999
    finally:
        spark.conf.unset("io.file.buffer.size")


def test_each_record_is_a_gzip_member_that_other_tools_can_read(spark):
    """Read with Python's zlib alone, member by member."""
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>é</p>"), (2, None, "x" * 2000), (3, None, "x" * 2000), (None, None, None)],
                                  "page_id bigint, url string, html string")
    folder = run_folder(spark, "archive-test")
    archive = write_archives(pages, folder)
    files = sorted(Path(folder).glob("part-*"))
    assert all(file.name.endswith(".warc.gz") for file in files)
    types, ids = [], set()
    for file in files:
        data = file.read_bytes()
        while data:
            member = zlib.decompressobj(wbits=31)
            record = member.decompress(data)
            assert member.eof and record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            data = member.unused_data
            head, _, block = record.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            assert int(fields["Content-Length"]) == len(block) - 4
            types.append(fields["WARC-Type"])
            ids.add(fields["WARC-Record-ID"])
            assert fields.get("WARC-Warcinfo-ID", f"<urn:uuid:{archive}>") == f"<urn:uuid:{archive}>"
    assert sorted(types) == ["response"] * 3 + ["revisit", "warcinfo"] and len(ids) == 5
    assert f"<urn:uuid:{archive}>" in ids
    assert sorted(map(str, read_archives(spark, folder).collect())) == sorted(map(str, read_archives(spark, folder, archive).collect()))


def test_members_of_any_length_end_in_a_zero_byte():
    for length in (0, 1, 1 << 24, (1 << 24) + 5):
        member = gzip_member(b"x" * length)
        assert member.endswith(b"\0") and len(gzip.decompress(member)) == length


def test_archives_of_other_tools_are_read(spark, tmp_path):
    """A made-up archive: other header order and case, a payload that quotes a record, bytes that aren't UTF-8, a cut end."""
    def record(kind, block, *lines):
        head = [f"WARC-Type: {kind}", *lines, f"content-length: {len(block)}"]
        return b"WARC/1.0\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    quoted = b"see " + record("response", b"HTTP/1.1 200 OK\r\n\r\nfake") + b"WARC/1.0 \xff end"
    records = [record("warcinfo", b"software: by hand"), record("request", b"GET / HTTP/1.1\r\n\r\n"),
               record("response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + quoted, "WARC-Target-URI: http://b.example/"),
               record("response", b"HTTP/1.1 404 Not Found\r\n\r\n", "WARC-Target-URI: http://c.example/"),
               record("revisit", b"HTTP/1.1 200 OK\r\nContent-Length: 7\r\n\r\n", "WARC-Payload-Digest: sha1:ABC", "WARC-Refers-To: <urn:x:1>"),
               record("response", b"HTTP/1.1 200 OK\r\n\r\nlost" + b"x" * 99, "WARC-Target-URI: http://lost.example/")[:-50]]
    (tmp_path / "1.warc.gz").write_bytes(b"".join(map(gzip.compress, records[2:])))
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(b"".join(records[:2])))
    read = {r.url: r for r in read_archives(spark, str(tmp_path)).collect()}
    assert len(read) == 3
    assert read["http://b.example/"].payload_digest == hashlib.sha1(quoted).hexdigest()
    assert read["http://b.example/"].payload_bytes == len(quoted)
    assert (read["http://c.example/"].payload, read["http://c.example/"].payload_bytes) == ("", 0)
    assert (read[None].record_type, read[None].payload_bytes, read[None].payload_digest) == ("revisit", 7, "ABC")
