"""Find amplifier accounts ("buzzers") in social-media posts with Apache Spark."""

__version__ = "0.1.0"
