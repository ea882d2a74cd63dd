"""Small labelled pages from which the main-text model learns. All of them are invented.

``data-main`` marks the elements that hold the main text, ``data-other`` what does not belong in them. The pages are skeletons of common
layouts: what counts is their tags, names and the amount of text, not what they say. ``LONG``,
``SHORT`` and ``LINKS`` stand for a paragraph, a few words, and a few links.
"""

LONG = "The river rose through the night, and by morning the lower fields lay under water for the first time in nine years. "
SHORT = "Read this next"
LINKS = '<a href="/a">First page</a> <a href="/b">Second page</a> <a href="/c">Third</a>'

PAGES = (
    """<body><header><h2>SHORT</h2>LINKS</header><nav class="menu"><ul><li>LINKS</li><li>LINKS</li></ul></nav>
    <article data-main><h1>SHORT</h1><p>LONG LONG</p><p>LONG</p><div class="ad" data-other>SHORT</div><h2>SHORT</h2><p>LONG LONG LONG</p><aside class="related" data-other><p>SHORT</p>LINKS</aside><ul><li>SHORT</li><li>LONG</li></ul><p>SHORT</p></article>
    <div class="ad">SHORT</div><div class="ad">LONG</div><aside class="sidebar"><h3>SHORT</h3><p>LONG</p><ul><li>LINKS</li></ul></aside><footer>SHORT LINKS <p>LONG</p></footer></body>""",
    """<body><div id="wrapper"><div id="header" class="site-header"><p>SHORT</p>LINKS</div><div class="navigation navbar"><ul><li>LINKS</li></ul></div>
    <div class="cookie notice banner"><p>LONG</p></div><div class="post-content entry" data-main><h1>SHORT</h1><p>LONG</p><p>SHORT</p><p>LONG LONG</p><blockquote>LONG</blockquote><p>LONG</p><div class="share social" data-other>LINKS</div></div>
    <div id="comments" class="comment-list"><h3>SHORT</h3><div class="comment"><p>LONG</p></div><div class="comment"><p>LONG LONG</p></div><form><p>SHORT</p></form></div>
    <div class="related recommended"><h3>SHORT</h3>LINKS</div><div id="footer"><p>LONG</p>LINKS</div></div></body>""",
    """<body><nav class="breadcrumb">LINKS</nav><div class="advert sponsored promo"><p>LONG</p></div><main><section class="article-body story" data-main><h1>SHORT</h1><p>LONG LONG</p>
    <table><tr><td>SHORT</td><td>SHORT</td></tr></table><p>LONG</p><pre>SHORT</pre><p>LONG</p><ol><li>LONG</li><li>SHORT</li></ol><div class="advert" data-other><p>LONG</p></div><p>SHORT</p>
    <section class="comments" data-other><h3>SHORT</h3><div class="comment"><p>LONG</p></div></section><form data-other><p>SHORT</p></form><footer data-other><p>SHORT</p></footer></section>
    <section class="newsletter subscribe"><h3>SHORT</h3><p>LONG</p></section><section class="comments discussion"><p>LONG</p><p>LONG LONG</p></section></main>
    <aside><p>LONG</p>LINKS</aside><footer class="footer"><p>SHORT</p><p>LONG</p></footer></body>""",
    """<body><div class="top menu"><p>LINKS</p></div><table><tr><td class="sidebar widget"><p>SHORT</p><ul><li>LINKS</li></ul></td><td class="content" data-main><h2>SHORT</h2><p>LONG</p><p>LONG</p><div>LONG LONG</div><p>SHORT</p></td></tr></table>
    <div class="share social">LINKS</div><div class="popup modal consent"><p>LONG</p></div><div class="pagination">LINKS</div><div class="copyright legal"><p>LONG</p></div></body>""",
    """<body><p>LINKS</p><div class="page"><div class="alert warning"><p>LONG</p></div><div class="text" data-main><h1>SHORT</h1><div>LONG</div><div>LONG LONG</div><div>SHORT</div><div>LONG</div><nav data-other>LINKS</nav><div class="ad" data-other><div>LONG</div></div></div>
    <div class="ads"><div>LONG</div></div><div class="replies comments"><div>LONG</div><div>SHORT</div></div><div class="footer">SHORT</div></div></body>""",
    """<body><div class="header">LINKS</div><div data-main><h1>SHORT</h1><p>LONG LONG</p><p>LONG</p><p>LONG LONG LONG</p><p>SHORT</p></div><form><label>SHORT</label><p>LONG</p></form><footer>SHORT</footer></body>""",
    """<body><header>LINKS</header><article data-main><h1>SHORT</h1><p>SHORT</p><p>SHORT</p></article><footer>SHORT</footer></body>""",
    """<body><nav>LINKS</nav><main><article class="post" data-main><h1>SHORT</h1><p>SHORT</p><div class="ad" data-other>SHORT</div><p>LONG</p><nav data-other>LINKS</nav></article></main><aside>SHORT</aside><footer>LINKS</footer></body>""",
    """<body><div class="menu">LINKS</div><div class="article content" data-main><p>SHORT</p><p>SHORT</p><aside data-other>SHORT</aside></div><div class="comments"><p>SHORT</p><p>LONG</p></div><div class="ad">SHORT</div></body>""",
    """<body><article data-main><h1>SHORT</h1><p>LONG</p><p>SHORT</p><div class="comments" data-other><p>SHORT</p><p>LONG</p></div></article><aside>LONG</aside></body>""",
    """<body data-main><h1>SHORT</h1><p>LONG</p><p>LONG LONG</p><p>LONG</p><p>SHORT</p></body>""",
)


def pages() -> list[str]:
    """The pages with their placeholders filled in."""
    return [page.replace("LONG", LONG).replace("SHORT", SHORT).replace("LINKS", LINKS) for page in PAGES]
