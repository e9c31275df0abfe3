"""Core Web Vitals analytics for a fleet of websites, on Apache Spark."""
