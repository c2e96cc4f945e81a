"""Lookup tables of standard TIFF and Exif tag names and enumerated value labels."""

# Tag names by directory (IFD) and tag number.
TAG_NAMES = {
    "Image": {
        0x00FE: "NewSubfileType",
        0x00FF: "SubfileType",
        0x0100: "ImageWidth",
        0x0101: "ImageLength",
        0x0102: "BitsPerSample",
        0x0103: "Compression",
        0x0106: "PhotometricInterpretation",
        0x0107: "Thresholding",
        0x010A: "FillOrder",
        0x010D: "DocumentName",
        0x010E: "ImageDescription",
        0x010F: "Make",
        0x0110: "Model",
        0x0111: "StripOffsets",
        0x0112: "Orientation",
        0x0115: "SamplesPerPixel",
        0x0116: "RowsPerStrip",
        0x0117: "StripByteCounts",
        0x0118: "MinSampleValue",
        0x0119: "MaxSampleValue",
        0x011A: "XResolution",
        0x011B: "YResolution",
        0x011C: "PlanarConfiguration",
        0x011D: "PageName",
        0x011E: "XPosition",
        0x011F: "YPosition",
        0x0128: "ResolutionUnit",
        0x0129: "PageNumber",
        0x012D: "TransferFunction",
        0x0131: "Software",
        0x0132: "DateTime",
        0x013B: "Artist",
        0x013C: "HostComputer",
        0x013D: "Predictor",
        0x013E: "WhitePoint",
        0x013F: "PrimaryChromaticities",
        0x0140: "ColorMap",
        0x0142: "TileWidth",
        0x0143: "TileLength",
        0x0144: "TileOffsets",
        0x0145: "TileByteCounts",
        0x0152: "ExtraSamples",
        0x0153: "SampleFormat",
        0x0156: "TransferRange",
        0x0200: "JPEGProc",
        0x0201: "JPEGInterchangeFormat",
        0x0202: "JPEGInterchangeFormatLength",
        0x0211: "YCbCrCoefficients",
        0x0212: "YCbCrSubSampling",
        0x0213: "YCbCrPositioning",
        0x0214: "ReferenceBlackWhite",
        0x8298: "Copyright",
        0x8769: "ExifIFDPointer",
        0x8825: "GPSInfoIFDPointer",
    },
    "Exif": {
        0x829A: "ExposureTime",
        0x829D: "FNumber",
        0x8822: "ExposureProgram",
        0x8824: "SpectralSensitivity",
        0x8827: "PhotographicSensitivity",
        0x8828: "OECF",
        0x8830: "SensitivityType",
        0x9000: "ExifVersion",
        0x9003: "DateTimeOriginal",
        0x9004: "DateTimeDigitized",
        0x9010: "OffsetTime",
        0x9011: "OffsetTimeOriginal",
        0x9012: "OffsetTimeDigitized",
        0x9101: "ComponentsConfiguration",
        0x9102: "CompressedBitsPerPixel",
        0x9201: "ShutterSpeedValue",
        0x9202: "ApertureValue",
        0x9203: "BrightnessValue",
        0x9204: "ExposureBiasValue",
        0x9205: "MaxApertureValue",
        0x9206: "SubjectDistance",
        0x9207: "MeteringMode",
        0x9208: "LightSource",
        0x9209: "Flash",
        0x920A: "FocalLength",
        0x9214: "SubjectArea",
        0x927C: "MakerNote",
        0x9286: "UserComment",
        0x9290: "SubSecTime",
        0x9291: "SubSecTimeOriginal",
        0x9292: "SubSecTimeDigitized",
        0xA000: "FlashpixVersion",
        0xA001: "ColorSpace",
        0xA002: "PixelXDimension",
        0xA003: "PixelYDimension",
        0xA004: "RelatedSoundFile",
        0xA005: "InteroperabilityIFDPointer",
        0xA20B: "FlashEnergy",
        0xA20C: "SpatialFrequencyResponse",
        0xA20E: "FocalPlaneXResolution",
        0xA20F: "FocalPlaneYResolution",
        0xA210: "FocalPlaneResolutionUnit",
        0xA214: "SubjectLocation",
        0xA215: "ExposureIndex",
        0xA217: "SensingMethod",
        0xA300: "FileSource",
        0xA301: "SceneType",
        0xA302: "CFAPattern",
        0xA401: "CustomRendered",
        0xA402: "ExposureMode",
        0xA403: "WhiteBalance",
        0xA404: "DigitalZoomRatio",
        0xA405: "FocalLengthIn35mmFilm",
        0xA406: "SceneCaptureType",
        0xA407: "GainControl",
        0xA408: "Contrast",
        0xA409: "Saturation",
        0xA40A: "Sharpness",
        0xA40B: "DeviceSettingDescription",
        0xA40C: "SubjectDistanceRange",
        0xA420: "ImageUniqueID",
        0xA430: "CameraOwnerName",
        0xA431: "BodySerialNumber",
        0xA432: "LensSpecification",
        0xA433: "LensMake",
        0xA434: "LensModel",
        0xA435: "LensSerialNumber",
        0xA500: "Gamma",
    },
    "GPS": {
        0: "GPSVersionID",
        1: "GPSLatitudeRef",
        2: "GPSLatitude",
        3: "GPSLongitudeRef",
        4: "GPSLongitude",
        5: "GPSAltitudeRef",
        6: "GPSAltitude",
        7: "GPSTimeStamp",
        8: "GPSSatellites",
        9: "GPSStatus",
        10: "GPSMeasureMode",
        11: "GPSDOP",
        12: "GPSSpeedRef",
        13: "GPSSpeed",
        14: "GPSTrackRef",
        15: "GPSTrack",
        16: "GPSImgDirectionRef",
        17: "GPSImgDirection",
        18: "GPSMapDatum",
        19: "GPSDestLatitudeRef",
        20: "GPSDestLatitude",
        21: "GPSDestLongitudeRef",
        22: "GPSDestLongitude",
        23: "GPSDestBearingRef",
        24: "GPSDestBearing",
        25: "GPSDestDistanceRef",
        26: "GPSDestDistance",
        27: "GPSProcessingMethod",
        28: "GPSAreaInformation",
        29: "GPSDateStamp",
        30: "GPSDifferential",
        31: "GPSHPositioningError",
    },
    "Interoperability": {1: "InteroperabilityIndex", 2: "InteroperabilityVersion"},
}

# Value labels for the most common enumerated tags.
VALUE_NAMES = {
    "Orientation": {
        1: "top-left",
        2: "top-right",
        3: "bottom-right",
        4: "bottom-left",
        5: "left-top",
        6: "right-top",
        7: "right-bottom",
        8: "left-bottom",
    },
    "ResolutionUnit": {1: "none", 2: "inch", 3: "centimetre"},
    "YCbCrPositioning": {1: "centred", 2: "co-sited"},
    "ExposureProgram": {
        0: "not defined",
        1: "manual",
        2: "normal program",
        3: "aperture priority",
        4: "shutter priority",
        5: "creative program",
        6: "action program",
        7: "portrait mode",
        8: "landscape mode",
    },
    "MeteringMode": {
        0: "unknown",
        1: "average",
        2: "centre-weighted average",
        3: "spot",
        4: "multi-spot",
        5: "pattern",
        6: "partial",
    },
    "Flash": {
        0: "did not fire",
        1: "fired",
        9: "fired, compulsory mode",
        16: "did not fire, compulsory mode",
        24: "did not fire, auto mode",
        25: "fired, auto mode",
        32: "no flash function",
    },
    "ColorSpace": {1: "sRGB", 65535: "uncalibrated"},
    "ExposureMode": {0: "auto", 1: "manual", 2: "auto bracket"},
    "WhiteBalance": {0: "auto", 1: "manual"},
    "SceneCaptureType": {
        0: "standard",
        1: "landscape",
        2: "portrait",
        3: "night scene",
    },
    "Compression": {
        1: "none",
        2: "CCITT 1D",
        3: "group 3",
        4: "group 4",
        5: "LZW",
        6: "JPEG",
        32773: "PackBits",
    },
    "LightSource": {
        0: "unknown",
        1: "daylight",
        2: "fluorescent",
        3: "tungsten",
        4: "flash",
        9: "fine weather",
        10: "cloudy weather",
        11: "shade",
        255: "other",
    },
    "SensingMethod": {
        1: "not defined",
        2: "one-chip colour area",
        3: "two-chip colour area",
        4: "three-chip colour area",
        5: "colour sequential area",
        7: "trilinear",
        8: "colour sequential linear",
    },
    "CustomRendered": {0: "normal", 1: "custom"},
    "GainControl": {
        0: "none",
        1: "low gain up",
        2: "high gain up",
        3: "low gain down",
        4: "high gain down",
    },
    "Contrast": {0: "normal", 1: "soft", 2: "hard"},
    "Saturation": {0: "normal", 1: "low", 2: "high"},
    "Sharpness": {0: "normal", 1: "soft", 2: "hard"},
    "SubjectDistanceRange": {
        0: "unknown",
        1: "macro",
        2: "close view",
        3: "distant view",
    },
}
