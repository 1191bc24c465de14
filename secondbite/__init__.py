"""Customer-return analytics on Spark: will a customer order again within six months?"""

__version__ = "0.1.0"
