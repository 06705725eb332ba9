"""Generate synthetic listing pages with malformed and edge-case anchor tags."""

from tests.awkward.draw import some

_HREFS = [
    "http://files.example/provas/2021/2021_medicina_PV_2.pdf",
    "https://files.example/provas/2021/2021_medicina_PV_2.pdf",
    "https://files.example/gabaritos/2021_medicina.PDF?x=1&amp;next=http://a.example",
    "https://files.example/padrao_resposta/letras_ledor.pdf?v=a/b#top",
    "https://files.example/gab/2019/direito.pdf",
    "/2025_prd_direito_libras_ampliada_gb99999999999.pdf",
    "../qu&iacute;mica_gab&#46;pdf",
    "medicina.pdf",
    "https://files.example/page.html",
    "https://files.example/notes.pdf.html",
]
_LABELS = [
    "",
    "Prova",
    "Caderno ١２",
    " Caderno&nbsp;<b>02</b>\n",
    "Padrão de resposta",
    "GABARITO &lt;final&gt; &amp;amp;",
    "Prova ampliada <!-- <a href=hidden.pdf> --> 3",
    "1 < 2 <img alt='</a>'>",
]
_ANCHOR_TEMPLATES = [
    '<a href="{}">{}</a>',
    "<A class=link HREF='{}' >{}</A >",
    "<a\n href = {}>{}</a>",
    '<a title="a > href=decoy.pdf" data-href="other.pdf" href="{}">{}</a>',
    '<a href="{}">{}',
    '<abbr href="{}">{}</abbr>',
    '<!-- <a href="{}">{}</a> -->',
    "<script>write('<a href=\"{}\">{}</a>')</script>",
    '<STYLE media="print"><a href="{}">{}</a></STYLE>',
    '<a name="{}">{}</a>',
]


def listing_pages(rng):
    for page_id in range(40):
        templates = some(rng, _ANCHOR_TEMPLATES, 8)
        html = "\n".join(
            template.format(rng.choice(_HREFS), rng.choice(_LABELS))
            for template in templates
        )
        year = rng.choice([2019, 2021, 2025])
        yield page_id, year, "https://listing.example", html if page_id else None
