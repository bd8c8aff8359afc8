"""Small labelled pages from which main-text extraction learns its weights.

The pages are made up.  Text between ``<!--text-->`` and ``<!--/text-->`` is main text.
"""

PAGES = [
    """<body><header class="site-header"><div class="logo">Daily</div><nav class="menu main-menu"><ul>
    <li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul></nav></header>
    <div class="cookie-notice banner"><p>We use cookies. <button>Accept</button></p></div>
    <main><article class="post"><!--text--><h1>Bridge opens</h1><p>The new bridge opened <b>today</b> after two years.</p>
    <h2>Traffic</h2><p>Cars use it from <a href="/x">Monday</a> on.</p><ul><li>Two lanes</li><li>One cycle path</li></ul><!--/text-->
    <div class="share social"><a href="#">Share</a><a href="#">Post</a></div></article></main>
    <aside class="sidebar widget"><h3>Popular</h3><ul><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul></aside>
    <section id="comments" class="comments"><h3>Comments</h3><div class="comment"><p>Great news for us all here!</p></div>
    <form class="reply"><label>Name</label><input><textarea></textarea><button>Send</button></form></section>
    <footer class="site-footer footer"><p>Copyright. All rights reserved.</p></footer></body>""",
    """<body><div class="topbar header"><a href="/">Start</a> <a href="/login">Log in</a></div>
    <div class="breadcrumb breadcrumbs"><a href="/">Home</a> / <a href="/b">Blog</a></div>
    <div class="ad ads advert advertisement"><p>Buy now and save a lot of money this week.</p></div>
    <div class="content entry-content"><!--text--><h1>Bread at home</h1><p>Mix flour, water and salt.</p><blockquote>Wait a day.</blockquote>
    <table><tr><th>Flour</th><td>500 g</td></tr></table><pre>bake 40 min</pre><!--/text-->
    <div class="sponsored promo promotion"><p>Our partner sells the best flour in town.</p></div>
    <!--text--><p>Let it cool before you cut it.</p><!--/text--></div>
    <div class="related recommended"><h3>More</h3><a href="/c">Cakes</a><a href="/d">Rolls</a></div>
    <div class="newsletter subscribe signup"><p>Get our letter every week.</p><form><input><select><option>Daily</option></select></form></div>
    <div id="footer" class="bottom copyright legal"><p>Imprint and privacy policy.</p></div></body>""",
    """<body><div role="navigation" class="nav navbar navigation"><a href="/a">A</a> <a href="/b">B</a></div>
    <div role="banner" class="masthead"><p>The paper of the valley</p></div>
    <div role="main" class="article body story"><!--text--><header><h1>Late snow</h1></header><section><p>Snow fell in <i>May</i>.</p>
    <figure><figcaption>The pass on Sunday.</figcaption></figure></section><dl><dt>Depth</dt><dd>Ten centimetres</dd></dl><!--/text-->
    <aside class="note"><p>Read all about our weather service.</p></aside></div>
    <div role="complementary" class="side rail"><p>Weather tomorrow: sun.</p></div>
    <div role="contentinfo" class="foot"><p>Contact us by mail.</p></div>
    <div class="popup modal overlay dialog notification alert" hidden><p>Please log in to read on.</p></div>
    <div id="disqus" class="responses discussion replies"><p>I saw it too, it was lovely.</p></div></body>""",
    """<body><!--text--><h1>Plain page</h1><p>This page has text and nothing else.</p><div>It ends <span>here</span>.</div><!--/text-->
    <dialog><p>Sign up?</p></dialog><menu><li><a href="/p">Print</a></li></menu></body>""",
    """<body><a class="skip-link" href="#c">Skip to content</a><div class="gdpr cookie cookies consent privacy"><p>We and our partners store data on your device.</p></div>
    <div class="toolbar search login account"><p>Find what you are looking for</p></div>
    <div class="post-content"><div class="entry-header"><!--text--><h1>The mill turns again</h1></div><p>After ten years the old mill grinds corn.</p>
    <p>The wheel had stood still since the flood took its lower boards. Two brothers from the village carved new ones from oak,
    cleared the channel of mud and stones, and let the water in again last week.</p><!--/text-->
    <div class="sharing shares buttons"><span>Tell your friends</span></div><div class="sponsor sponsors adsense banners"><p>Flour from our friends at half price.</p></div>
    <!--text--><p>It opens on Sundays.</p><!--/text--><div class="tags tagged categories"><p>Filed under mills</p></div></div>
    <div class="author-box bio"><p>She writes about old houses.</p></div><div class="pagination pager"><p>Next page</p></div>
    <div class="trending latest popular recommendations"><p>What others read now</p></div><div class="feedback reviews"><p>I went there and liked it.</p></div>
    <div class="site-info colophon credits"><p>Made with care in the valley.</p></div></body>""",
    # Pages whose class names tell nothing: only links and tags set the text apart.
    """<body><div><div><a href="/">Home</a> <a href="/n">News</a> <a href="/s">Sport</a> <a href="/w">Weather today</a></div></div>
    <ul><li><a href="/1">Local</a></li><li><a href="/2">World</a></li><li><a href="/3">Money and work</a></li><li><a href="/4">Letters</a></li></ul>
    <div><!--text--><h1><a href="/ferry">The ferry sails again</a></h1><p>The old ferry left the harbour this morning for the first time since the storm.</p>
    <p>About forty people were on board, and <a href="/crew">the crew</a> had put out flags.</p><h2>Repairs</h2>
    <p>The hull had to be mended in three places. A yard on the other shore did the work.</p>
    <ul><li>New planks on both sides</li><li>A second pump</li></ul><p>It now sails every hour until dusk.</p><!--/text--></div>
    <div><h3><a href="/5">Harbour wall to be raised</a></h3><h3><a href="/6">Fish prices fall again</a></h3></div>
    <div><a href="/about">About us</a> | <a href="/terms">Terms of use</a> | <a href="/mail">Contact</a></div><div>Daily Press</div></body>""",
    """<body><table><tr><td><a href="/">Start</a></td><td><a href="/a">Garden</a></td><td><a href="/b">Kitchen</a></td></tr></table>
    <div><p><a href="/">Start</a> / <a href="/a">Garden</a></p></div>
    <div><div><!--text--><h2>When to cut apple trees</h2><p>Cut in late winter, while the tree is at rest and no hard frost is due.</p>
    <p>Take out dead wood first. Then open the crown, so that light reaches every branch.</p>
    <p>See <a href="/saws">which saw to use</a> for thick wood.</p><p>Clean cuts heal within a year.</p><!--/text--></div></div>
    <ul><li><a href="/7">Pears</a></li><li><a href="/8">Plums and cherries</a></li><li><a href="/9">Hedges</a></li><li><a href="/10">Roses</a></li></ul>
    <p><a href="/top">Back to the top</a></p></body>""",
]
