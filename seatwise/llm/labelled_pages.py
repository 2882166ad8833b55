"""A small labelled table for the article classifier: pages made up for training.

Blocks inside an element with ``data-keep`` belong to the article, all others do not.
"""

from __future__ import annotations

from itertools import product

_LONG = "The council met on Tuesday to discuss the new bridge, which will cost more than was planned. " * 3
_SHORT = "It rained all day."
_LINKS = "".join(f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Sport", "About us"))

LABELLED_PAGES = [
    f"""<body><nav><ul>{_LINKS}</ul></nav><div class="ad">Buy two lamps and get a third one free today.</div>
    <article><div data-keep><h1>Bridge to cost more</h1><p>{_LONG}</p><p>{_SHORT}</p><p>Yes.</p><p>{_LONG}</p>
    </div></article><footer>Copyright, all rights reserved. {_SHORT}</footer></body>""",
    f"""<body><header><h1>The Daily Paper</h1><p>{_SHORT}</p></header><main><div data-keep><h2>Storm passes</h2>
    <p>{_SHORT}</p><p>{_LONG} <a href="/more">Read the report</a></p><ul><li>Two roads closed</li><li>No one hurt
    </li></ul></div><div class="share">Share this page with friends</div><section id="comments"><h3>Comments</h3>
    <p>{_LONG}</p><p>Great news!</p></section></main><aside><h3>Most read</h3><p>{_LONG}</p></aside></body>""",
    f"""<body><div id="menu">{_LINKS}</div><div class="cookie-notice">We use cookies. {_LONG}</div>
    <div data-keep><h1>How to plant a tree</h1><p>{_LONG}</p><p>{_LONG}</p><p>{_LONG}</p></div>
    <form>Your address <input> Send</form><div class="footer">{_LONG}</div></body>""",
    f"""<body><ul>{_LINKS}</ul><div><div data-keep><p>{_LONG}</p><p>{_LONG}{_LONG}</p></div></div>
    <p><a href="/a">Next page</a></p><p><a href="/b">Previous page</a></p><p>Contact</p></body>""",
    f"""<body><article><div data-keep><h1>Notes</h1><p>{_SHORT}</p><p>No.</p></div><div class="related">
    <h3>Related</h3><p>{_SHORT}</p></div><aside><p>{_SHORT}</p></aside></article><div class="sidebar"><p>{_LONG}
    </p></div><p>Page 1 of 3</p></body>""",
    f"""<body><article><div data-keep><p>{_SHORT} {_SHORT}</p><p><a href="/x">See the table of results</a></p>
    <table><tr><td>1</td><td>2</td></tr></table><p>{_LONG}</p></div></article><nav>{_LINKS}</nav></body>""",
    f"""<body class="no-sidebar"><div class="site-header">{_LINKS}</div><div class="content with-sidebar"><div data-keep>
    <div class="entry-header"><h1>Market opens</h1></div><p>{_LONG}</p><p>{_SHORT}</p></div></div>
    <div class="sidebar-right"><p>{_LONG}</p></div><div class="site-footer"><p>{_SHORT}</p></div></body>""",
    f"""<body><div data-keep><h1>Harbour closed</h1><p>{_LONG}</p><p>{_SHORT}</p><p>{_LONG}</p></div></body>""",
    f"""<body><article><div data-keep><h1>Fog</h1><p>{_LONG}</p><p>{_SHORT}</p></div></article></body>""",
    f"""<body><ul>{_LINKS}</ul><div data-keep><p>{_LONG}</p></div><p><a href="/c">Ten more stories that you should read
    today</a></p><div data-keep><p>{_LONG}</p><p>{_SHORT} {_SHORT}</p></div></body>""",
    f"""<body><div data-keep><p>{_SHORT}</p></div></body>""",
    """<body><div data-keep><p>Sold.</p></div></body>""",
    f"""<body><div data-keep><p>{_LONG}</p></div><p><a href="/d">All stories of the week by our own writers</a></p></body>""",
]

#: What may stand before, in and after an article; every combination is a page.
_BEFORE = ("", f"<nav>{_LINKS}</nav>", "<nav><a href='/'>Home</a></nav>", f"<ul>{_LINKS}</ul>",
           f"<header><p>{_SHORT}</p></header>")
_ARTICLES = (f"<h1>Fish &amp; chips</h1><p>{_SHORT}</p><p>Yes.</p>", f"<h1>Fog</h1><p>{_LONG}</p><p>{_LONG}</p>",
             f"<p>{_LONG}</p><p>{_SHORT}</p>", f"<h2>Rain</h2><p>Wet.</p><p>{_LONG}</p>")
_AFTER = ("", f"<footer>{_SHORT}</footer>", "<footer>Legal</footer>", f"<div class='comments'><p>{_LONG}</p></div>",
          f"<div class='related'><article><p>{_LONG}</p></article></div>", f"<aside><p>{_SHORT}</p><p>{_LONG}</p></aside>",
          "<p><a href='/e'>Five other stories for you</a></p>")

LABELLED_PAGES += [f"{before}<{tag}><div data-keep>{article}</div></{tag}>{after}"
                   for before, article, after, tag in product(_BEFORE, _ARTICLES, _AFTER, ("article", "div"))]
