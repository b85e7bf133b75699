"""Models and fitted transforms: feature scaling, PCA, clustering, trees and the online model."""
