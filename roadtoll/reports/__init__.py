"""Analytical crash reports: fatality rates, OLAP cube views, trends and rankings."""
