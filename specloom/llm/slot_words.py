"""Lowercase English word lists used to classify the tokens of a text as slots."""

NUMBERS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""

# Currency and percentages, length, mass, volume, time, and other physical units.
UNITS = """
    $ € £ ¥ dollar dollars cent cents euro euros yen rupee rupees % percent
    mm cm m km meter meters metre metres centimeters centimetres kilometers kilometres inch inches ft foot feet
    yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    ms sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    ° degree degrees mph kph hz watts kw kwh volts joules calories kb mb gb tb
"""

# Words that are capitalized only at the start of a sentence.
FUNCTION_WORDS = """
    the an this that these those each every all some any both no not
    he she it we you they his her its our your their my there here
    what which who whom whose when where why how
    is are was were do does did has have had can could will would should may might must
    and but or if then so because since while after before although however also now
    in on at to of for from by with about as over under between during
    find calculate compute determine solve given suppose assume let consider write explain choose answer question
"""
