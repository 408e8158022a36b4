"""Individually labelled URLs, chosen as hard cases for a keyword filter. All are synthetic and use reserved domains."""

# Legitimate sites whose hostnames or paths contain common blocklist keywords.
ALLOWED_URLS = """
    trackandfieldclub.example/results
    railtrack-heritage.example.org/timetable
    soundtrack-archive.example.net/composers
    www.birdtracker.example.org/sightings
    issues.example.net/tracker/open
    bannerhospital.example.com/visiting-hours
    evening-banner.example/local/council
    quilts-and-banners.example.net/patterns
    adultliteracy.example.org/tutors
    townlibrary.example/adult-fiction
    eveningschool.example.com/adult-learners/spanish
    pharmacyfaculty.example.org/admissions
    stmarys.example/patients/pharmacy
    caterpillars.example.net/species
    oilspills-research.example.org/papers
    nutcracker-ballet.example.com/cast
    bridge-crack-inspection.example/methods
    alphabets.example.org/greek
    www.diabetes-support.example/meals
    roadsafety.example.net/schools
    threads-and-beads.example.com/knitting
    compiler.example.org/downloads/source
    ship-replica-museum.example/tickets
    database.example.net/manual/replication
    torrential-rain.example.org/warnings
    scampi-recipes.example.com/dinner
    consumer-office.example/advice/report-a-scam
    mailserver.example.org/docs/spam-filter
    security-training.example.net/phishing-awareness
    popup-theatre.example.com/programme
    surgery.example/appointments/time-slots
    teachers-union.example.org/affiliated-schools
    convoy-escort-history.example.net/ships
    campsite.example.com/pitches/electric-hookup
    gambling-addiction-help.example.org/counselling
    asthma-clinic.example/inhaled-steroids
    creditunion.example.net/savings/rates
    freesoftware.example.org/licences
    winter-olympiad.example.com/winners
""".split()

# Spam, scam and other unwanted sites, most of which contain no blocklist keyword.
BLOCKED_URLS = """
    secure-login-verify-account.example/signin
    account-update-confirm.example.com/verify
    bank-login-alert.example.net/unlock-account
    parcel-redelivery-fee.example.org/pay-now
    wallet-verify-secure.example/seed-phrase
    claim-your-prize-now.example.com/winner
    free-giftcards-claim.example.net/survey
    you-won-a-phone.example/claim-prize
    instant-cash-no-check.example.org/apply-now
    fastcash-loans247.example.com/instant
    double-your-crypto.example.net/deposit
    crypto-giveaway-live.example/claim
    get-rich-from-home.example.org/secret
    miracle-weightloss-offer.example.com/order-now
    no-prescription-meds.example.net/order
    cheap-meds-rx.example/bonus-offer
    freespins-bonus.example.org/no-deposit
    luckyspin777.example.com/bonus
    vegas-bonus-codes.example.net/freespins
    livebet365win.example/odds-bonus
    hot-singles-nearby.example.org/chat-now
    livecam-girls.example.com/hot
    free-movies-hd-stream.example.net/watch-free
    serials-and-cracked-apps.example/free-download
    buy-followers-cheap.example.org/order
    cheap-designer-fakes.example.com/outlet-sale
    virus-alert-call-now.example.net/support-alert
    click.adnetwork.example/redirect/offer
    pixel.adtracking.example.org/click
    best-casino-bonus.example.com/slots
""".split()
