"""Invented pages whose article is marked, from which the weights of page markup start.

They show layouts that do not name their article: the label, an ``itemprop`` on the
element that holds it, is read for learning and measuring only.
"""

LABELLED_PAGES = (
    """<html><body><div class="top"><a href="/">Lantern Weekly</a> <a href="/a">World</a> <a href="/b">Local</a></div>
    <div class="wrap"><div itemprop="articleBody"><h1>Bridge reopens after spring repairs</h1><p>The old bridge carries
    traffic again since Monday, two weeks earlier than the council had planned.</p><p>Workers replaced forty beams and
    painted the railings. <a href="/m">Maps of the detour</a> will be taken down this week.</p><p>It cost less, too.</p>
    </div><div><h3>More stories</h3><ul><li><a href="/1">Harbour fair returns</a></li><li><a href="/2">Two new bus lines</a>
    </li><li><a href="/3">School wins chess cup</a></li></ul></div></div><div>Published by Lantern Press</div></body></html>""",
    """<body><table><tr><td><a href="/">Start</a><br><a href="/all">All recipes</a><br><a href="/new">New</a></td><td>
    <div itemprop="articleBody"><h2>Barley soup</h2><p>Soak the barley overnight. Fry the onions slowly until they are soft
    and sweet, then add stock and barley.</p><ul><li>200 g barley</li><li>three onions</li><li>one litre of stock</li></ul>
    <p>Let it simmer for an hour and serve it with bread.</p></div></td><td><b>Tip:</b> <a href="/pans">Pans on sale</a>
    </td></tr></table><p><a href="/imprint">Imprint</a> | <a href="/privacy">Privacy</a> | <a href="/help">Help</a></p></body>""",
    """<div id="page"><div><span>Signed out</span> <a href="/in">Sign in</a></div><section itemprop="articleBody"><h1>How tides
    work</h1><div><p>The moon pulls the water nearest to it a little more than the rest of the planet.</p></div><div><p>Twice
    a day the sea rises and falls, and where a bay is narrow, the water climbs much higher.</p><blockquote>The sea keeps no
    calendar, but it is never late.</blockquote></div><div><p>Sailors print tables of it.</p></div></section><section><h2>Read
    next</h2><div><a href="/w">Why waves break</a></div><div><a href="/s">Salt and ice</a></div></section><section>
    <a href="/terms">Terms</a> <a href="/jobs">Jobs</a> <span>All rights reserved</span></section></div>""",
    """<body><ul><li><a href="/d">Guide</a><li><a href="/r">Reference</a><li><a href="/f">Questions</a></ul><div><div
    itemprop="articleBody"><h1>Install the pump</h1><ol><li>Close the valve and let the pipe run dry.<li>Screw the pump to the
    wall, with the arrow pointing up.<li>Open the valve slowly and look for leaks.</ol><p>If it hums but moves no water, there
    is still air in the pipe. Open the small screw on top until water comes.</p><pre>pressure: 2 bar</pre></div></div><div>
    <a href="/p">Previous</a> <a href="/n">Next</a></div><div>Was this page helpful?</div></body>""",
)
