"""Short public word lists that hint at personal data: common given names, street words and country codes."""

# Common given names in English, French, German and Spanish, in alphabetical order.
GIVEN_NAMES = (
    "Adam Alejandro Alexander Alice Amelia Amy Ana Andrea Andreas Andrew Angela Anna Anne Anthony Antoine Antonio Barbara "
    "Benjamin Bernd Brian Camille Carlos Carmen Caroline Catherine Charles Charlotte Christian Christine Christopher Claire "
    "Claudia Daniel David Deborah Diego Elena Elizabeth Emily Emma Eric Eva Felix Fernando Florian Francisco Frank George "
    "Grace Hannah Hans Helen Henry Isabel Jack Jacques James Jan Jean Jennifer Jessica Joan John Jonas Jorge Joseph Juan "
    "Julia Julie Karen Karin Katharina Kevin Klaus Laura Lena Linda Lisa Louis Lucas Lucy Luis Manuel Marco Margaret Maria "
    "Marie Mark Markus Martin Mary Matthew Michael Miguel Monika Nancy Nicolas Nicole Oliver Olivia Pablo Patricia Patrick "
    "Paul Pedro Peter Philippe Pierre Rachel Rebecca Richard Robert Rosa Ruth Samuel Sandra Sarah Sofia Sophie Stefan Stephen "
    "Susan Sylvie Thomas Ursula Victoria Werner William Wolfgang"
).split()

# Words for kinds of streets, in English, French, German and Spanish.
STREET_WORDS = (
    "street st road rd avenue ave lane ln drive dr boulevard blvd court square terrace "
    "rue chemin impasse quai strasse straße weg platz allee gasse calle avenida plaza paseo"
).split()

# Countries whose bank accounts have an international number.
ACCOUNT_COUNTRIES = "AT BE CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IS IT LI LT LU LV MC MT NL NO PL PT RO SE SI SK SM".split()

# Months and units that follow a number without making it a house number.
NUMBER_WORDS = (
    "january february march april may june july august september october november december "
    "januar februar märz mai juni juli oktober dezember janvier février mars avril juin juillet août septembre octobre "
    "novembre décembre enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()
