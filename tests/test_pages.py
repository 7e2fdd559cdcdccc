"""Tests that extraction from stored pages matches a reference HTML parser."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from quotelake import schemas
from quotelake.operators.pages import extract_table_rows, select_valid_listing_rows
from quotelake.quality.landing import check_page_health
from quotelake.quality.queries import audit_listing_pages
from tests.compare import connect
from tests.listing_html import make_page, parse_rows, make_row
from tests.support import row_multiset, make_df

# Synthetic pages with adversarial markup.
EDGE_CASE_PAGES = [
    None,
    "",
    "<p>Slow down</p>",
    make_page(),
    '<table class="coin-table"></table>',
    make_page(make_row(), make_row()),
    make_page(
        make_row(),
        before=f'<table class="coin-table-mini"><tbody>{make_row("NO")}</tbody></table>',
    ),
    make_page(
        make_row(),
        before=f'<table data-class="coin-table"><tbody>{make_row("NO")}</tbody></table>',
    ),
    make_page(
        make_row(),
        before=f'<table class="Coin-Table" title=" class=coin-table">{make_row("NO")}</table>',
    ),
    make_page(
        make_row(),
        before=f"<!-- {make_page(make_row('NO')).replace('<!-- -->', '')} -->",
    ),
    make_page(
        make_row(),
        before=f"<SCRIPT type='x'>if (a<b) x = '{make_page(make_row('NO'))}';</SCRIPT>",
    ),
    make_page(make_row()) + make_page(make_row("SECOND")),
    make_page(make_row())
    .replace('"wide coin-table"', "coin-table")
    .replace("td>", "TD >"),
    make_page(make_row())
    .replace('class="', "\nclass = '\t")
    .replace('">', "' hidden>"),
    make_page(
        '<tr><td colspan="9">Advert</td></tr>',
        "<tr></tr>",
        make_row(c3="<span>$1</span>"),
        make_row(),
    ),
    make_page(
        make_row(c7="<span>$1</span>", c8="", c9="<progress></progress><pre>1</pre>")
    ),
    make_page(
        make_row(
            c7="<span>a<span>b<span>c</span>d</span>e</span>",
            c8="<p></p>",
            c4="<span></span>",
        )
    ),
    make_page(
        make_row(c5="<span>" * 12 + "deep" + "</span>!" * 12),
        make_row(c3="<abbr>no</abbr><a>$2</a>"),
    ),
    make_page(
        make_row(c1="<table><tbody><tr><td>x</td><td>y</td></tr></tbody></table>"),
        make_row("NEXT"),
    ),
    make_page(
        make_row(
            c3='<img alt=\'<a>no</a>\'><a title="1 > 0" class="[&>p]:x">$3<br/></a>'
        )
    ),
    make_page(
        make_row("İΣ", " ΟΔΟΣ\n<b>Жук</b> 🚀 "),
        make_row(name="1 < 2 > 0 & so", price="&lt;$0.0&hellip;1"),
    ),
    make_page(
        make_row(
            name="&amp;lt; &#x27;&#39;&#x1F680;&#128640; &#150;&#0;&#xD800;&#99999999999;"
        )
    ),
    make_page(
        make_row(name="&Eacute;&apos;&dollar; &copy 2025 &ampx &bogus; &# &; &lt;b&gt;")
    ),
    make_page(
        make_row(c1='<i title="1 > 0 <td></tr>"></i>', c3="<a href=/x?a=b>$4</a >"),
        make_row("NEXT"),
    ),
    make_page(make_row()).replace(
        "</tbody>", f"</tbody><tfoot>{make_row('NO')}</tfoot>"
    ),
    make_page(
        make_row(c2='<p title=" class=coin-name">no</p><p class="coin-name-x">no</p>')
    ),
    '<table class="coin-table"></table>' + make_page(make_row("SECOND")),
    make_page(*[make_row(name="x" * 2000)] * 1500),
    make_page(
        *[make_row(c0="<table></table>", c1="<table><tr><td>x</td></tr></table>")] * 300
    ),
]
for depth in (18, 100, 1000):
    spans = "<span>" * depth + "12%" + "</span>!" * depth
    tables = (
        "<table><tbody><tr><td>" * depth
        + "<p>$9</p>"
        + "</td></tr></tbody></table>" * depth
    )
    EDGE_CASE_PAGES.append(
        make_page(
            make_row(c4=spans),
            make_row("B", c1=tables, c8=tables),
            make_row("C"),
            make_row("D", c7=spans),
        )
    )


@pytest.fixture(scope="module")
def tricky_pages():
    crawled_at = datetime(2024, 3, 9, 19, 30, 5, 999_999)
    return [
        (100 - n, crawled_at, f"url{n // 2}", html)
        for n, html in enumerate(EDGE_CASE_PAGES)
    ]


@pytest.fixture(scope="module")
def sample_pages(sample):
    return connect(sample).sql("FROM listing_pages").fetchall()


def build_expected_rows(pages):
    for page_id, crawled_at, _, html in pages:
        formatted_time = f"{crawled_at + timedelta(hours=7):%Y:%m:%d-%H:%M:%S}"
        for row_no, fields in enumerate(parse_rows(html or "") or [], 1):
            if None not in fields[:6]:
                optional_fields = ["$" if text is None else text for text in fields[6:]]
                yield page_id, row_no, formatted_time, *map(
                    str.lower, fields[:2]
                ), *fields[2:6], *optional_fields


def is_duplicate_page(page, pages):
    return any(other[1:3] == page[1:3] and other[0] < page[0] for other in pages)


def build_expected_health(pages):
    for page in pages:
        table = parse_rows(page[3] or "")
        rows = table or []
        rejected_count = sum(None in fields[:6] for fields in rows)
        defaulted_count = sum(None in fields for fields in rows) - rejected_count
        error_flags = {
            "no_html": page[3] is None,
            "no_table": table is None,
            "empty": not rows,
        }
        status = next(
            filter(error_flags.get, error_flags), "partial" if rejected_count else "ok"
        )
        yield page[0], status, len(
            rows
        ), rejected_count, defaulted_count, is_duplicate_page(page, pages)


def test_extracts_rows_from_edge_case_pages(spark, tricky_pages):
    listing_df = select_valid_listing_rows(
        extract_table_rows(make_df(spark, schemas.PAGE, tricky_pages).repartition(4))
    )
    assert row_multiset(listing_df.drop("crawl_time")) == Counter(
        build_expected_rows(tricky_pages)
    )


def test_reports_health_of_edge_case_pages(spark, tricky_pages):
    health_df = check_page_health(make_df(spark, schemas.PAGE, tricky_pages))
    assert row_multiset(health_df) == Counter(build_expected_health(tricky_pages))


def test_handles_omitted_row_and_cell_end_tags(spark):
    html = (
        make_page(make_row("A"), make_row("B"))
        .replace("</td>", "")
        .replace("</tr>", "")
    )
    listing_df = select_valid_listing_rows(
        extract_table_rows(make_df(spark, schemas.PAGE, [{"html": html}]))
    )
    assert row_multiset(listing_df, "row_no", "symbol", "volume_24h") == {
        (1, "a", "$30"): 1,
        (2, "b", "$30"): 1,
    }


def test_reports_health_of_sample_pages(spark, sample, sample_pages):
    assert row_multiset(audit_listing_pages(spark, sample)) == Counter(
        build_expected_health(sample_pages)
    )
