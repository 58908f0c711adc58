"""Small web pages for training the main-text classifier.

The pages are invented.  Text of the article stands in elements with the
attribute ``data-main``; all other text is furniture.
"""

_LONG = ("The council met on Tuesday evening to discuss the new bridge, which has been closed to lorries since the "
         "spring, and agreed to ask two firms for a second opinion before the summer.")
_MIDDLE = "Repairs are likely to take six weeks, and the ferry will run every hour until then."
_SHORT = "Nobody was hurt."
_MENU = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("Home", "News", "Sport", "About us"))
_NOTICE = "We use cookies to improve your visit. By going on you agree to our use of them on this site."
_COMMENT = "I have used this bridge every day for years and nobody ever asked us what we think about lorries on it."

LABELLED_PAGES = [
    # an article element with short and long paragraphs
    f"<nav><ul>{_MENU}</ul></nav><div class='ad'>Buy a new car today.</div><article><h1 data-main>Bridge stays shut</h1>"
    f"<p data-main>{_LONG}</p><p data-main>{_SHORT}</p><p data-main>{_MIDDLE}</p></article>"
    "<footer>&copy; 2020 The Daily &middot; All rights reserved by the owners of this paper.</footer>",
    # one short text; long adverts and footers around it
    f"<header><a href='/'>The Daily</a></header><div class='ad'>{_LONG}</div><article><h1 data-main>Update</h1>"
    f"<p data-main>{_SHORT}</p></article><footer>{_LONG}</footer>",
    # reader comments and a newsletter form inside the article
    f"<main><article><h1 data-main>Ferry timetable</h1><p data-main>{_MIDDLE}</p><p data-main>{_LONG}</p>"
    f"<form><p>Your address</p><p>{_NOTICE}</p></form><div class='comments'><p>{_COMMENT}</p><p>Well said!</p></div>"
    f"</article><aside><p>{_LONG}</p><p>{_SHORT}</p></aside></main>",
    # no semantic elements: text density decides
    f"<div><a href='/'>Home</a> <a href='/n'>News</a></div><div><p data-main>{_LONG}</p><p data-main>{_MIDDLE}</p>"
    f"<p data-main>{_LONG}</p></div><div><a href='/1'>{_MIDDLE}</a></div><div><a href='/2'>{_LONG}</a></div>"
    "<div>Imprint</div><div>Page 3</div>",
    f"<div class='cookie-notice'>{_NOTICE}</div><div id='sidebar'><p>{_LONG}</p></div><div><h2 data-main>River news</h2>"
    f"<p data-main>{_LONG}</p><p data-main>{_SHORT}</p><p data-main>{_LONG}</p></div><div>Share</div>"
    f"<div><a href='/a'>Older</a> <a href='/b'>Newer</a></div><div class='footer'>{_MIDDLE}</div>",
    # links inside running text belong to it
    f"<ul>{_MENU}</ul><article><p data-main>{_MIDDLE} <a href='/map'>See the map of all crossings.</a></p>"
    f"<p data-main><a href='/x'>Read the report</a></p><div class='related'><a href='/y'>{_MIDDLE}</a></div></article>"
    "<div>Contact</div><div>Terms of use</div>",
    # names of furniture on the page and on a wrapper; the headline in a header of the article
    f"<body class='single has-sidebar'><header>The Daily</header><div class='content-sidebar-wrap'><article>"
    f"<header class='entry-header'><h1 data-main>Bridge stays shut</h1></header><p data-main>{_LONG}</p>"
    f"<p data-main>{_SHORT}</p></article><div class='sidebar'><p>{_LONG}</p></div></div><footer>{_MIDDLE}</footer></body>",
    # lists of links and teasers inside the article that no name gives away
    f"<article><h1 data-main>Bridge stays shut</h1><ul>{_MENU}</ul><p data-main>{_LONG}</p><p data-main>{_MIDDLE}</p>"
    f"<ul>{_MENU}</ul><p data-main>{_LONG}</p><div><a href='/1'>{_MIDDLE}</a></div><div><a href='/2'>{_LONG}</a></div>"
    "<div><a href='/3'>Ferry timetable</a></div></article>",
    f"<main><h1 data-main>Ferry timetable</h1><p data-main>{_MIDDLE}</p><h2 data-main>Fares</h2><p data-main>{_SHORT}</p>"
    f"<p data-main>{_LONG}</p><div><a href='/a'>Older</a></div><div><a href='/b'>Newer</a></div><ul>{_MENU}</ul></main>",
    # articles with nothing after them, and a wrapper with a name of furniture around the main text
    f"<article><h1 data-main>Update</h1><p data-main>{_LONG}</p><p data-main>{_SHORT}</p></article>",
    f"<div>The Daily</div><article><p data-main>{_MIDDLE}</p><p data-main>{_LONG}</p></article>",
    f"<article><p data-main>{_SHORT}</p></article>",
    f"<main class='widget'><article><p data-main>{_LONG}</p><ul><li data-main>{_SHORT}</li><li data-main>{_MIDDLE}</li>"
    f"</ul><div><a href='/4'>{_MIDDLE}</a></div><div><a href='/5'>{_MIDDLE}</a></div></article></main>",
]
