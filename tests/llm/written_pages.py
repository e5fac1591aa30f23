"""Pages written by hand for the tests, each with its main text; layouts are those of common kinds of sites."""

# Pages that the training pages were adapted to.
PAGES = {
    "blog": ("""<!doctype html><html><head><title>Bread</title></head><body class="home single postid-7"><div id="page" class="site">
<header id="masthead"><p class="site-title"><a href="/">The Slow Oven</a></p><nav id="site-navigation"><ul><li><a href="/a">About</a>
<li><a href="/r">Recipes</a></ul></nav></header><div id="primary"><article id="post-7" class="hentry"><h1 class="entry-title">Rye bread in two days</h1>
<div class="entry-content"><p>Rye needs time. Mix flour, water and a spoon of starter in the evening.</p><p>The next morning, add salt &amp; the rest
of the flour.<ul><li>500 g of rye flour</li><li>400 g of water</li></ul><p style="display:none">Pin this recipe for later!</p>
<h2>Baking</h2><p>Bake it hot for ten minutes, then for an hour at a lower heat.</div></article>
<div id="comments"><h2>Two thoughts on this</h2><ol class="comment-list"><li><p>Mine came out flat, what did I do wrong?</p></li></ol></div></div>
<div id="secondary" class="widget-area"><h3>Recent posts</h3><ul><li><a href="/1">Buns</a></li></ul></div>
<footer id="colophon"><div class="site-info">Proudly baked since 2011.</div></footer></div></body></html>""",
             ["Rye bread in two days", "Rye needs time. Mix flour, water and a spoon of starter in the evening.",
              "The next morning, add salt & the rest of the flour.", "500 g of rye flour", "400 g of water", "Baking",
              "Bake it hot for ten minutes, then for an hour at a lower heat."]),
    "news": ("""<html><body><div class="top-bar"><a href="/">Home</a> <a href="/w">World</a> <a href="/s">Sport</a></div>
<div class="cookie-banner"><p>We use cookies to improve this site.</p><button>Accept</button></div><main><h1>Harbour bridge reopens after repairs</h1>
<p>The bridge across the harbour opened to traffic again on Monday, three weeks earlier than planned.</p>
<div class="advertisement"><p>Save on car insurance today.</p></div>
<p>"We found less rust than we feared," said the engineer in charge.</p><blockquote>It is good to have it back.</blockquote>
<p>Lorries have to wait until June.</p></main><aside class="related"><h3>More on this</h3><ul><li><a href="/x">Ferry timetable changes</a></li></ul></aside>
<form class="newsletter"><label>Your morning briefing</label><input><button>Sign up</button></form>
<footer><p>&copy; 2024 Harbour Courier. All rights reserved.</p></footer></body></html>""",
             ["Harbour bridge reopens after repairs",
              "The bridge across the harbour opened to traffic again on Monday, three weeks earlier than planned.",
              '"We found less rust than we feared," said the engineer in charge.', "It is good to have it back.", "Lorries have to wait until June."]),
    "manual": ("""<html><body><div class="wrapper"><div class="sidebar"><ul><li><a href="1">Install</a></li><li><a href="2">Configure</a></li><li><a href="3">Upgrade</a></li></ul></div>
<div class="content"><div class="breadcrumbs"><a href="/">Docs</a> <a href="/p">Pumps</a></div><h1>Replacing the filter</h1><p>Switch the pump off first.</p>
<ol><li>Open the lid.</li><li>Take the old filter out.</li><li>Put the new one in.</li></ol><pre>pump --reset filter</pre>
<table><tr><th>Model<th>Filter<tr><td>P2<td>F-11</table></div></div><div class="footer">Version 3.1</div></body></html>""",
               ["Replacing the filter", "Switch the pump off first.", "Open the lid.", "Take the old filter out.", "Put the new one in.",
                "pump --reset filter", "Model", "Filter", "P2", "F-11"]),
    "magazine": ("""<body><nav><a href=/>Front page</a> <a href=/i>Issues</a></nav><article><header><h1>The last lamplighter</h1></header>
<section><p>Every evening at six, he takes the ladder from the wall.</p><p>There are forty lamps on his round, and he knows each by its sound.</p>
<div class="share social"><a href=#>Share</a> <a href=#>Post</a></div><p>His son works in an office.</p></section></article>
<div id="disqus_thread"><p>What a lovely story, my grandfather did the same.</p><p>Thank you for writing this down.</p></div>
<div id="colophon"><p>Printed on recycled paper.</p></div></body>""",
                 ["The last lamplighter", "Every evening at six, he takes the ladder from the wall.",
                  "There are forty lamps on his round, and he knows each by its sound.", "His son works in an office."]),
    "untidy": ("""<html><head><title>x<body><div id=main class="a""><h1>Notes on moss</h1><p title='don't touch'>Moss grows where grass gives up.<!-->
<p>It needs no roots<br>and little light.</p></p><noscript><p>It drinks through its leaves.</div><div class=footer>Contact us</div>""",
               ["Notes on moss", "Moss grows where grass gives up.", "It needs no roots and little light.", "It drinks through its leaves."]),
}


# Pages that the training pages were not adapted to.
UNSEEN = {
    "recipe": ("""<html><body class="archive"><div id="container"><div id="header"><h1><a href="/">Kitchen Notes</a></h1><p>Cooking for two</p></div>
<div id="nav"><a href="/soups">Soups</a> | <a href="/pies">Pies</a></div><div id="content"><div class="post"><h2>Leek soup</h2>
<p>A soup for cold evenings, ready in half an hour.</p><h3>You need</h3><ul><li>three leeks</li><li>two potatoes</li></ul>
<p>Cut the leeks and fry them slowly. Add the potatoes and a litre of water.</p><p>Season and serve.</p></div>
<div class="navigation"><a href="/older">Older posts</a></div></div><div id="sidebar"><h2>About me</h2><p>I cook and write in a small flat.</p></div>
<div id="footer"><p>Powered by an old stove.</p></div></div></body></html>""",
               ["Leek soup", "A soup for cold evenings, ready in half an hour.", "You need", "three leeks", "two potatoes",
                "Cut the leeks and fry them slowly. Add the potatoes and a litre of water.", "Season and serve."]),
    "science": ("""<html><body><header class="navbar"><a href="/">Field Station</a><form role="search"><input><button>Go</button></form></header>
<main id="main-content"><article><h1>Why owls turn their heads</h1><p class="lead">An owl cannot move its eyes.</p>
<figure><img src=o.jpg><figcaption>A barn owl at dusk.</figcaption></figure><p>Its neck has fourteen bones, twice as many as ours.</p>
<p>Blood reaches the brain even when the head is turned far around.</p></article>
<section class="comments"><h2>3 comments</h2><div class="comment"><b>Ines</b><p>I saw one last night!</p></div></section></main>
<aside><h3>Popular</h3><ol><li><a href=1>Bats at noon</a></li></ol></aside><footer><a href=/imprint>Imprint</a></footer></body></html>""",
                ["Why owls turn their heads", "An owl cannot move its eyes.", "A barn owl at dusk.", "Its neck has fourteen bones, twice as many as ours.",
                 "Blood reaches the brain even when the head is turned far around."]),
    "town": ("""<html><body><div class="alert"><p>Offices are closed on Friday.</p></div><div class="main-nav"><ul><li><a href=a>Services</a><li><a href=b>Council</a></ul></div>
<div class="page-body"><h1>Collecting garden waste</h1><p>Garden waste is collected every second week from March to November.</p>
<p>Put the bin out before seven in the morning.</p><h2>What may go in</h2><ul><li>Leaves and grass</li><li>Small branches</li></ul></div>
<div class="feedback-form"><form><label>Was this page helpful?</label><button>Yes</button><button>No</button></form></div>
<div class="bottom"><p>Town Hall, Market Square 1</p></div></body></html>""",
             ["Collecting garden waste", "Garden waste is collected every second week from March to November.",
              "Put the bin out before seven in the morning.", "What may go in", "Leaves and grass", "Small branches"]),
    "letter": ("""<html><body><h1>A letter from the coast</h1><p>The storm took the old pier on Tuesday.<p>Nobody was hurt, but the boats lie on the beach.
<p>We start to rebuild next week.<hr><div class="share-buttons"><a href=#>Send</a></div><h3>Leave a reply</h3><form><textarea>Your words</textarea><button>Post</button></form></body></html>""",
               ["A letter from the coast", "The storm took the old pier on Tuesday.", "Nobody was hurt, but the boats lie on the beach.",
                "We start to rebuild next week."]),
}
