"""Named jobs, each ``job(spark, data_dir) -> DataFrame`` over a folder of tables.

``cleaning`` (readings to line slot tables and reports), ``routes`` (route
files and route order), ``prices`` (batch prices and publishing), ``messages``
(decoding, pricing and auditing the message log) and ``streams`` (the
streaming jobs run end to end).
"""
