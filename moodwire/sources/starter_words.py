"""A small starter lexicon for trying out any job before a production lexicon is available."""

# Common sentiment words, keyed by score from most negative (-5) to most positive (5).
WORDS_BY_SCORE = {
    -5: "abhorrent atrocious despicable horrific loathsome monstrous",
    -4: "appalling awful disgusting dreadful furious hate horrible miserable terrible worst",
    -3: "afraid angry ashamed bad cruel disaster nasty rotten stupid ugly unfair",
    -2: "annoying boring broken disappointed fail lonely sad scary upset worried wrong",
    -1: "awkward confused doubtful dull iffy meh noisy slow tired uneasy",
    1: "agree calm decent fair fine handy okay ready steady tidy",
    2: "cheerful cool enjoy friendly glad hopeful nice pleased proud thanks welcome",
    3: "beautiful delicious excited fun good grateful great happy impressive lovely",
    4: "amazing awesome brilliant delighted excellent fantastic love perfect wonderful",
    5: "ecstatic glorious magnificent overjoyed phenomenal sublime",
}
