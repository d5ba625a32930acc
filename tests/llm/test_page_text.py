"""Main text on pages whose layout, not their names, tells what is what."""

from cinetally.llm import wrappers


def texts(spark, pages):
    rows = [(n, "http://h.example/x", page, "x", 1) for n, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id int, url string, html string, text string, wrapper int")
    return [r.text for r in wrappers.extract(table).orderBy("page_id").collect()]


def test_text_that_stays_the_same_is_no_main_text(spark):
    menu = "<div class=x1>" + "".join(f"<p>Section {n} of the long menu</p>" for n in range(20)) + "</div>"
    pages = [f"{menu}<div class=x2><p>Story {n}.</p><p>Read on!</p></div>" for n in range(30)]
    assert texts(spark, pages) == [f"Story {n}. Read on!" for n in range(30)]


def test_surroundings_and_articles_far_down(spark):
    deep, end = "<div>" * 300, "</div>" * 300
    page = f"{deep}<nav>Menu<div>more</div></nav><article><h1>Head</h1><aside>Ad<nav>x</nav></aside><p>Text %d</p></article>{end}<footer>f</footer>"
    assert texts(spark, [page % 1, page % 2]) == ["Head Text 1", "Head Text 2"]
    plain = f"{deep}<aside>Ad</aside><p>Only %d</p>{end}"
    assert texts(spark, [plain % 1, plain % 2]) == ["Only 1", "Only 2"]


def test_repeated_pages_and_long_text(spark):
    long = "word " * 100_000
    pages = [f"<div class=a><p>{long}</p></div><div class=b>short</div>"] * 2
    assert texts(spark, pages) == [long.strip()] * 2
