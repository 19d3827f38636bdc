"""Transformations and reports over readings and trials. These modules do not write results."""
