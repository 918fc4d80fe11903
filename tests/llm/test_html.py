import html
import re

import pytest

from docklens.llm.html_blocks import Page
from docklens.llm.html_templates import MIN_PAGES, infer_templates, extract_main_text
from docklens.llm.tables import read_table
from docklens.session import BROADCAST_BYTES, ROWS_PER_TASK
from tests.llm.corpora import (
    make_df,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)

# All sites and pages in this module are synthetic.
PAGE_SCHEMA = "page_id int, url string, html string"


def collect_extracted_texts(pages):
    rows = extract_main_text(
        with_clashing_columns(
            make_df(((n, *page) for n, page in enumerate(pages)), PAGE_SCHEMA)
        )
    ).collect()
    assert not rows or preserves_clashing_columns(rows)
    return [row.text for row in sorted(rows)]


def article(seed):
    """Return a headline and paragraphs. Some articles share the same closing sentence."""
    paragraphs = [prose(100 * seed + i, 30) for i in range(1 + seed % 4)]
    return [
        prose(-seed - 10**6, 5),
        *paragraphs,
        *["A sentence that many authors like."] * (seed % 3 == 0),
    ]


def make_html_paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


def unmarked_page(seed, blocks):
    """Build a page without semantic tags or class names, so detecting boilerplate requires comparing pages."""
    return f"""<div class=a><div class=b>The Daily Spoke</div><a href=/>Start</a> <a href=/x>{prose(seed, 2)}</a></div>
        <div class=c><p>{prose(7, 200)}</p><p>{prose(8, 100)}</p></div>
        <div class=d><div class=e id=post-{seed}><h1>{blocks[0]}</h1><div class=f>{make_html_paragraphs(blocks[1:])}
        <p>Thank you for reading us.</p>{"<div class=g>Members only.</div>" * (seed % 2)}</div></div>
        <div class=h>{prose(900 + seed % 2, 40)}</div></div><div class=i>Page {seed}, made with care</div>"""


def marked_page(seed, blocks):
    return f"""<html><head><title>{blocks[0]}</title><script>let x = "</p>";</script></head><body class=has-sidebar>
        <header><h1>Site {seed}</h1></header><nav>{prose(seed, 9)}</nav>
        <main><article><header><h1>{blocks[0]}</h1></header>
        <div class="ad-slot">{prose(seed + 1, 50)}</div>{make_html_paragraphs(blocks[1:])}<form>{prose(seed + 2, 9)}</form>
        <section id=comments><article><p>{prose(seed + 3, 500)}</article></section></article></main>
        <aside>{prose(seed + 4, 300)}</aside><div style="display: none">{prose(seed + 5, 9)}</div><footer>{seed}"""


def commented_page(seed, blocks):
    """Build a page with unmarked comments far longer than the article, and a teaser in an <article> tag."""
    comments = "".join(
        f"<div class=k><div>{prose(n, 2)}</div><p>{prose(seed * n, 90)}</div>"
        for n in range(5, 9)
    )
    return f"""<div><a href=/>Start</a> | <a href=/{seed}>Issue {seed}</a></div>
        <div class=m><div class=s><div class=post-header><h1>{blocks[0]}</h1></div>{make_html_paragraphs(blocks[1:])}</div>
        <div class=t>{comments}</div></div><div class=u><article>{prose(seed, 9)}</article></div>"""


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<P>a &amp;amp;\n\t b&#233;&nbsp;&lt;i&gt; <B>bo</b>ld<p>next",
            ["a &amp; bé <i> bold", "next"],
        ),
        ("1 < 2 <!-- <p>no --> and<br>more</div></p>", ["1 < 2 and", "more"]),
        (
            "<ul><li>one<li>two<ul><li>deep</ul></ul><table><tr><td>a<td>b",
            ["one", "two", "deep", "a", "b"],
        ),
        (
            "<p title='a>b'>kept <button><b>click</b></button>whole<span hidden>no</p><p>after",
            ["kept whole", "after"],
        ),
        (
            "<p>a <svg><path d='1'/><text>icon</text></svg>b</p><style>p{}</style><script>never closed",
            ["a b"],
        ),
        ("<p>cut off <a href='x", ["cut off"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
    ],
)
def test_parses_blocks_from_malformed_html(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


@pytest.mark.parametrize("limits", [{}, {BROADCAST_BYTES: 0, ROWS_PER_TASK: 10}])
def test_extracts_articles_across_site_layouts(configure, limits):
    for limit, value in limits.items():
        configure(limit.key, str(value))
    story = article(7)
    cases = [
        *[
            ("https://unmarked.test", unmarked_page, seed, article(seed))
            for seed in range(1, 25)
        ],
        *[
            ("https://marked.test", marked_page, seed, article(seed))
            for seed in range(1, 9)
        ],
        *[
            ("https://commented.test", commented_page, seed, article(seed))
            for seed in range(1, 9)
        ],
        *[("https://copies.test", marked_page, seed, story) for seed in range(5)],
        *[
            ("https://near-copies.test", marked_page, seed, [*story, prose(seed, 20)])
            for seed in range(5)
        ],
        ("https://one-page.test", marked_page, 1, story),
        (None, commented_page, 1, story),
    ]
    texts = collect_extracted_texts(
        [
            (site and f"{site}/{seed}", layout(seed, blocks))
            for site, layout, seed, blocks in cases
        ]
    )
    assert texts == ["\n".join(case[-1]) for case in cases]


def test_infers_templates_for_rare_layouts_on_large_host():
    cases = [(marked_page(seed, article(seed)), seed) for seed in range(100, 600)]
    cases += [(unmarked_page(seed, article(seed)), seed) for seed in range(1, 25)]
    for class_prefix in "jklmnopqrstuvwxyz":
        for seed in range(1, 2 * MIN_PAGES, 2):
            cases.append(
                (
                    unmarked_page(seed, article(seed)).replace(
                        "class=", f"class={class_prefix}"
                    ),
                    seed,
                )
            )
    texts = collect_extracted_texts(
        [(f"https://large.test/{i}", source) for i, (source, _) in enumerate(cases)]
    )
    assert texts == ["\n".join(article(seed)) for _, seed in cases]


def test_duplicate_articles_with_distinct_markup_are_not_treated_as_template():
    story, quote = article(103), prose(104, 20)
    cases = [
        (unmarked_page(seed, article(seed)), article(seed)) for seed in range(1, 100)
    ]
    for seed in range(4):
        source = unmarked_page(seed, story).replace(
            "<p>Thank", f"<blockquote>{quote}</blockquote><p>Thank"
        )
        cases.append((source, [*story, quote]))
    assert collect_extracted_texts(
        [("https://large.test/", source) for source, _ in cases]
    ) == ["\n".join(b) for _, b in cases]


def test_stored_templates_apply_to_new_page_with_additional_roles():
    history_df = make_df(
        [
            (seed, "https://site.test/", unmarked_page(seed, article(seed)))
            for seed in range(1, 25)
        ],
        PAGE_SCHEMA,
    )
    new_page_df = make_df(
        [(0, "https://site.test/", unmarked_page(31, article(31)) + "<nav>New</nav>")],
        PAGE_SCHEMA,
    )
    assert extract_main_text(
        new_page_df, infer_templates(history_df)
    ).first().text == "\n".join(article(31))


def test_handles_misleading_markup_without_template():
    story = article(1)
    short_text = prose(2, 30)
    long_text = prose(3, 200)
    title = f"<h1>{story[0]}</h1>"
    body = make_html_paragraphs(story[1:])
    extra_blocks_by_html = {
        f"<div class='layout sidebar-right'><div>{title}{body}</div></div><footer>{long_text}": [],
        f"<main><article class='post comments-open'>{title}{body}</article></main><aside>{long_text}": [],
        f"<form><div class=no-ads>{title}{body}<div class=ad>{long_text}</div></div></form><footer>{short_text}": [],
        f"<div class=banner><h1>Site</h1><p>{long_text}</div><div>{title}{body}</div>": [],
        f"<div id=cookiebar>{short_text}</div><div id=rightsidebar>{long_text}</div><div>{title}{body}</div>": [],
        f"<article>{title}<div class=ad data-url=//x/>{short_text}</div><script src=//x/>let a</script>{body}": [],
        f"<article>{title}{body}<section><h2>Responses</h2><article><p>{long_text}</article></section></article>": [],
        f"<main><article><p>{short_text}</article><article>{title}{body}</article><article><p>{long_text}": [],
        f"<table><tr><td><a href=/>Start</a><td>{title}{body}<td>{prose(4, 8)}</table>": [],
        f"<div><p>{long_text}</div><div role=main>{title}{body}</div>": [],
        f"<div class=a><p>{long_text}</div>{title}<div itemprop=articleBody>{body}</div>": [],
        f"<article>{title}<article>{body}</article></article>": [],
        f"<article>{title}{body}<section id=side-effects><h2 id=related-work>Work</h2><p>{short_text}": [
            "Work",
            short_text,
        ],
        f"<article>{title}{body}<pre>x = 1 <span class=comment># one</span></pre>": [
            "x = 1 # one"
        ],
        f"<article>{title}{body}<p>cut off in a <button>but": ["cut off in a"],
    }
    texts = collect_extracted_texts([(None, source) for source in extra_blocks_by_html])
    assert texts == [
        "\n".join(story + extra_blocks)
        for extra_blocks in extra_blocks_by_html.values()
    ]


def test_handles_edge_case_pages():
    paragraphs = [prose(seed, 20) for seed in range(10_000)]
    cases = {
        None: "",
        "": "",
        "just text": "just text",
        "<nav>only a menu</nav>": "",
        "<div class=x>left</div><div class=y>more</div>": "left\nmore",
        "<form><nav>up</nav><h1>Title</h1><p>The page is in a form.</form>": "Title\nThe page is in a form.",
        "<div>" * 20_000 + "deep": "deep",
        "<a b='" * 50_000: "",
        f"<article>{make_html_paragraphs(paragraphs)}": "\n".join(paragraphs),
    }
    assert (
        collect_extracted_texts(
            [("http://odd.test/", source) for source in [*cases, *cases]]
        )
        == [*cases.values()] * 2
    )
    assert collect_extracted_texts([]) == []


def test_extracted_corpus_text_matches_article_elements(spark, data_dir):
    for row in extract_main_text(read_table(spark, data_dir, "pages")).collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text == "\n".join(
            " ".join(html.unescape(text).split()) for text in fragments if text.strip()
        )
