import math
import random

from pyspark.sql import functions as F

from tickweave.llm import main_text, quality, toxicity


def test_text_counts(documents, odd_rows):
    text = "a b c d\n a b c #\n\na b c d\n \n"
    rows = documents([*odd_rows, (20, text)]).select("doc_id", quality.text_counts("text").alias("n")).collect()
    got = {r.doc_id: tuple(r.n) for r in rows}
    assert got[20] == (12, 12, 1, 1, 11, 3)
    assert got[1] == got[2] == got[3] == (0,) * 6
    assert got[6] == (15000, 3000 * len("alonglineoftext"), 0, 0, 15000, 1)


def test_binomial_tail_is_exact():
    for n, k, p in [(20, 1, 0.2), (50, 0, 0.1), (200, 3, 0.05)]:
        exact = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
        assert math.isclose(quality.at_most_probability(k, n, p), exact, rel_tol=1e-9)


def test_cutoffs_limit_false_rejection_and_need_proof(spark):
    rows = spark.range(2000).selectExpr(
        "IF(id % 100 = 0, 'few', 'many') AS stratum", "id % 4 > 0 AS good",
        "IF(id % 4 > 0, (id % 10) / 100D, 0.5D) AS score")
    cutoffs = quality.safe_cutoffs(rows, F.col("good"), {"s": F.col("score")}, F.col("stratum"))
    assert set(cutoffs) == {"many"} and 0.09 <= cutoffs["many"]["s"] < 0.5


def test_toxicity_learns_new_words_and_scores_held_out_texts(documents):
    rows, marks = [], []
    for i in range(1200):  # made-up texts; "grumf..." is a made-up insult
        toxic = i % 5 == 0
        rows.append((i, f"some words {i % 37} about things" + f" you grumf{'abc'[i % 3]}le snorb" * toxic))
        marks.append((i, int(toxic)))
    docs = documents(rows)
    labels = docs.sparkSession.createDataFrame(marks, "doc_id long, toxic int")
    model = toxicity.fit(docs.where("doc_id < 900"), labels.where("doc_id < 900"))
    scored = docs.where("doc_id >= 900").select("doc_id", model.score(toxicity.votes("text", model.mined)).alias("s"))
    assert all((r.s >= 0.3) == (r.doc_id % 5 == 0) for r in scored.collect())
    plain = toxicity.fit(documents([]), labels.limit(0))
    assert 0 <= documents([(1, None)]).select(plain.score(toxicity.votes("text", []))).first()[0] < 0.3


def test_main_text_of_unseen_pages(documents):
    page = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body>
    <div id="top-menu"><a href=/>Home</a></div><div class="newsletter"><p>Sign up for our letter today.</p></div>
    <article><header><h1>Title &amp; more</h1></header><p>First <b>bold</b>
    line.<p>Ok.<form>Vote</form></article><div class="comments"><p>A reader wrote a rather long comment here.</p></div>
    <footer>End</footer>"""
    got = documents([(1, page), (2, None), (3, ""), (4, "<nav>x</nav>")]).select(main_text.main_text("text")).collect()
    assert [r[0] for r in got] == ["Title & more\nFirst bold line.\nOk.", "", "", ""]


def test_main_text_inside_wrappers_and_after_unclosed_elements():
    extract = main_text.extractor(main_text.trained_tree())
    # Made-up pages.
    story = "<h1>Title</h1><p>The ferry was late again, and nobody on the pier was surprised.</p><p>It rained.</p>"
    text = "Title\nThe ferry was late again, and nobody on the pier was surprised.\nIt rained."
    comments = ("<section class=comments><article><p>I was on that ferry too, and the captain was very sorry about "
                "it.</p></article></section>")
    menu, footer = "<nav><a href=/>Home</a></nav>", "<footer>All rights reserved by the paper.</footer>"
    for before, after in [("<body class='no-sidebar'>", "</body>"), ("<body class='sidebar'>", "</body>"),
                          ("<form>", "</form>"), ("<div class='widget'>", "</div>")]:
        for tag in ("article", "main"):
            assert extract(f"{before}{menu}<{tag}>{story}</{tag}>{comments}{footer}{after}") == text
    assert extract(f"<form>{menu}<div class=content>{story}</div>{comments}{footer}</form>") == text
    assert extract(f"<article><p class=share>Share this{story}</article>") == text
    assert extract("<article><ul><li class=share>Share<li>Bread<li>Salt</ul></article>") == "Bread\nSalt"
    assert extract("<article><table><tr><td class=ad>Buy<td>Oats<tr><td>Rye</table></article>") == "Oats\nRye"


def test_main_text_keeps_articles_in_telling_wrappers():
    """Made-up pages of known articles, with wrappers, headers and unclosed elements as they occur."""
    extract = main_text.extractor(main_text.trained_tree())
    random.seed(9)
    words = "the ferry was late again and nobody on the pier had seen such rain since spring".split()
    for _ in range(150):
        lines = [" ".join(random.choices(words, k=random.randint(12, 30))) for _ in range(random.randint(2, 5))]
        before, after = random.choice([
            ("<div class='content ad-free'>", "</div>"), ("<div class='post comments-open'>", "</div>"), ("<article>", "</article>"),
            ("<main class=has-sidebar>", "</main>"), ("<article><section id=social-history>", "</section></article>"),
            ("<div class='entry-content'>", "</div>")])
        title = random.choice(["<h1>Title</h1>", "<header class='entry-header'><h1>Title</h1></header>"])
        between = random.choice(["", "<iframe src=x>", "<button>", "<p class=share>Share</p>", "<iframe>x</iframe>", "<!-- <p>y -->"])
        page = (f"<body><nav class=main-nav><a href=/>Home</a></nav>{before}{title}"
                f"{between.join(f'<p>{line}</p>' for line in lines)}{after}"
                f"<div class=post-comments><p>{' '.join(words)}</p></div><footer class=site-footer>End of page</footer>")
        assert extract(page) == "\n".join(["Title", *lines]), page


def test_main_text_with_formulas_and_open_comments():
    extract = main_text.extractor(main_text.trained_tree())
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x = 2</annotation></semantics></math>"
    assert extract(f"<article><p>Here {formula} holds.</p></article>") == "Here x=2 holds."
    assert extract("<article><p>Seen.</p><!-- x <p>Not seen.</p></article>") == "Seen."
    assert extract("<script>a = '<!--'</script><article><p>Seen.</p></article>") == "Seen."
