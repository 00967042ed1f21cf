"""slabstack: a Spark-native price lake for collectible trading cards.

It stages a weekly card catalogue with market prices, builds card and price-variant
dimensions, a weekly price fact and a leaderboard of the dearest cards; screens and scores
marketplace listings against the card they were searched for; summarises each card's
listing market; audits the crawls that fetched it all; and answers search, card-detail
and listing requests in bulk.
"""

__version__ = "0.1.0"
