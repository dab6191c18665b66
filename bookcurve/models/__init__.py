"""Regression models on the journey feature matrix: MLlib boosted trees and nearest neighbours."""
