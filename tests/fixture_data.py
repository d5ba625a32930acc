"""Small hand-made catalogs, ratings and texts with known results."""

MOVIES = [
    "movieId,title,genres",
    "1,Harbor Lights (1995),Drama",
    '2,"Long Road, The (2001)",Adventure|Drama',
    '3,"Say ""Hello"" (1988)",Comedy',
    "4,Ten Votes (2010),Action",
    "5,Exactly Four (1999),Drama",
    "6,Never Seen (2005),Horror",
    "10,Été à Nice (1972),Romance",
]


def rating_lines():
    ratings = ([("1", 4.5)] * 11 + [("2", 4.0)] * 11 + [("2", 5.0)] + [("3", 5.0)] * 13
               + [("4", 5.0)] * 10 + [("5", 4.0)] * 14 + [("10", 0.5)])
    lines = ["userId,movieId,rating,timestamp"]
    for user, (movie, rating) in enumerate(ratings):
        lines.append(f"{user},{movie},{rating},0")
    return lines


POPULARITY_REPORT = [
    "00001\tÉté à Nice (1972)",
    "00010\tTen Votes (2010)",
    "00011\tHarbor Lights (1995)",
    "00012\tLong Road, The (2001)",
    '00013\tSay "Hello" (1988)',
    "00014\tExactly Four (1999)",
]

TOP_RATED_REPORT = [
    '"Long Road, The (2001)"\t 4.083333333333333 12',
    "Harbor Lights (1995)\t 4.5 11",
    '"Say ""Hello"" (1988)"\t 5.0 13',
]

REVIEW_COUNTS_REPORT = ["1\t11", "10\t1", "2\t12", "3\t13", "4\t10", "5\t14"]

TEXT = "the cat  the\tdog\r\n\n  The cat,\fthe été \n"

WORD_COUNT_REPORT = ["The\t1", "cat\t1", "cat,\t1", "dog\t1", "the\t3", "été\t1"]
